-- Twenty most commented films (ties by _id) with their comment counts.
SELECT f.title, CAST(COUNT(*) AS BIGINT) AS count
FROM film_comments c JOIN films f ON f._id = c.movie_id
GROUP BY f._id, f.title
ORDER BY count DESC, f._id
LIMIT 20
