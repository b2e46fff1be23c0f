-- Shortest chains of shared films from the actor in most casts.
WITH RECURSIVE seen AS (SELECT DISTINCT _id AS film, unnest("cast") AS actor FROM films),
c AS (SELECT * FROM seen WHERE actor IS NOT NULL),
start AS (SELECT actor FROM c GROUP BY actor ORDER BY COUNT(*) DESC, actor LIMIT 1),
walk(actor, links) AS (
    SELECT actor, 0 FROM start
    UNION
    SELECT b.actor, w.links + 1 FROM walk w JOIN c a ON a.actor = w.actor JOIN c b ON b.film = a.film WHERE w.links < 12
),
near AS (SELECT actor, MIN(links) AS links FROM walk GROUP BY actor)
SELECT p.actor, CAST(n.links AS INTEGER) AS links,
       (SELECT MIN(a.film) FROM c a JOIN c b ON a.film = b.film JOIN near m ON m.actor = b.actor
        WHERE a.actor = p.actor AND m.links = n.links - 1) AS film_id
FROM (SELECT DISTINCT actor FROM c) p LEFT JOIN near n ON n.actor = p.actor
