-- Document count of each stored collection.
SELECT 'films' AS collection, CAST(COUNT(*) AS BIGINT) AS documents FROM films
UNION ALL
SELECT 'film_comments', COUNT(*) FROM film_comments
UNION ALL
SELECT 'cinemas', COUNT(*) FROM cinemas
