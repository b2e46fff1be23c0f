-- Final number of comment rows per movie_id, unknown movies included.
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS comments FROM film_comments GROUP BY movie_id
