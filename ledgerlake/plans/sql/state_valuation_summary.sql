-- Customers and property valuation statistics per state and wealth segment.
WITH s AS (SELECT DISTINCT * FROM shoppers)
SELECT state, wealth_segment, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST((2 * CAST(SUM(property_valuation) AS HUGEINT) * 1000 + COUNT(property_valuation))
            // (2 * COUNT(property_valuation)) AS DOUBLE) / 1000 AS mean_valuation,
       MIN(property_valuation) AS min_valuation, MAX(property_valuation) AS max_valuation
FROM s GROUP BY state, wealth_segment
ORDER BY state, wealth_segment
