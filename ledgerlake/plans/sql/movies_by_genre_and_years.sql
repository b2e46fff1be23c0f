-- Films whose first genre is Drama or Comedy and whose year lies in 1940..1949.
SELECT * FROM films
WHERE len(genres) > 0 AND genres[1] IN ('Drama', 'Comedy') AND year BETWEEN 1940 AND 1949
