-- Comments per film that has any, with title and year, most commented first.
SELECT CAST(COUNT(*) AS BIGINT) AS count, f.title, f.year
FROM film_comments c JOIN films f ON f._id = c.movie_id
GROUP BY f._id, f.title, f.year
ORDER BY count DESC
