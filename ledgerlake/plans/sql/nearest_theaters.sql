-- The nearest other theater of every theater with two usable coordinates, by comparing all pairs.
WITH t AS (
    SELECT _id, location.geo.coordinates[1] AS lon, location.geo.coordinates[2] AS lat FROM cinemas
    WHERE len(location.geo.coordinates) = 2 AND location.geo.coordinates[1] BETWEEN -180 AND 180 AND location.geo.coordinates[2] BETWEEN -90 AND 90
),
pairs AS (
    SELECT a._id AS theater_id, b._id AS nearest_id,
           pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2) AS h
    FROM t a JOIN t b ON a._id <> b._id
)
SELECT theater_id, nearest_id, 2 * 6371 * asin(least(sqrt(h), 1)) AS distance_km
FROM pairs QUALIFY ROW_NUMBER() OVER (PARTITION BY theater_id ORDER BY h, nearest_id) = 1
