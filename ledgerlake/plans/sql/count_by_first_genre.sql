-- Number of films whose first listed genre is Drama.
SELECT CAST(COUNT(*) FILTER (WHERE len(genres) > 0 AND genres[1] = 'Drama') AS BIGINT) AS count FROM films
