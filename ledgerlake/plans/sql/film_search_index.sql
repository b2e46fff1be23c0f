-- Terms of film titles and plots with their weight in each film.
WITH found AS (
    SELECT _id AS film_id, unnest(list_concat(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'),
                                              COALESCE(regexp_extract_all(lower(plot), '[\p{L}\p{M}\p{Nd}]+'), []))) AS term
    FROM films
),
postings AS (SELECT term, film_id, COUNT(*) AS occurrences FROM found GROUP BY 1, 2)
SELECT term, film_id, occurrences,
       occurrences * ln(CAST((SELECT COUNT(*) FROM films) AS DOUBLE) / COUNT(*) OVER (PARTITION BY term)) AS weight
FROM postings
