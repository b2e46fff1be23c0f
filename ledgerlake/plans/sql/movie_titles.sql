-- Title and year of films whose first genre is Drama or Comedy, year in 1940..1949.
SELECT title, year FROM films
WHERE len(genres) > 0 AND genres[1] IN ('Drama', 'Comedy') AND year BETWEEN 1940 AND 1949
