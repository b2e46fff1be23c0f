-- Customers table of the normalized customer sheet: ids numbered by each value's smallest customer_id.
WITH s AS (SELECT DISTINCT customer_id, first_name, last_name, gender, DOB, job_title,
    NULLIF(job_industry_category, 'n/a') AS job_industry_category, wealth_segment, deceased_indicator,
    owns_car, address, postcode, state, country, property_valuation FROM shoppers),
countries AS (SELECT country, ROW_NUMBER() OVER (ORDER BY MIN(customer_id), country NULLS LAST) AS country_id
    FROM s GROUP BY country),
segments AS (SELECT wealth_segment, ROW_NUMBER() OVER (ORDER BY MIN(customer_id), wealth_segment NULLS LAST) AS wealth_segment_id
    FROM s GROUP BY wealth_segment),
coded AS (SELECT s.*, c.country_id, w.wealth_segment_id FROM s
    LEFT JOIN countries c ON s.country IS NOT DISTINCT FROM c.country
    LEFT JOIN segments w ON s.wealth_segment IS NOT DISTINCT FROM w.wealth_segment),
states AS (SELECT state, country_id, ROW_NUMBER() OVER (ORDER BY MIN(customer_id), state NULLS LAST, country_id NULLS LAST) AS state_id
    FROM coded GROUP BY state, country_id),
coded2 AS (SELECT coded.*, st.state_id FROM coded
    LEFT JOIN states st ON coded.state IS NOT DISTINCT FROM st.state AND coded.country_id IS NOT DISTINCT FROM st.country_id),
address AS (SELECT address, postcode, state_id, ROW_NUMBER() OVER (ORDER BY MIN(customer_id), address NULLS LAST, postcode NULLS LAST, state_id NULLS LAST) AS address_id
    FROM coded2 GROUP BY address, postcode, state_id),
jobs AS (SELECT job_title, job_industry_category, ROW_NUMBER() OVER (ORDER BY MIN(customer_id), job_title NULLS LAST, job_industry_category NULLS LAST) AS job_id
    FROM coded2 GROUP BY job_title, job_industry_category),
pros AS (SELECT owns_car, property_valuation, wealth_segment_id, ROW_NUMBER() OVER (ORDER BY MIN(customer_id), owns_car NULLS LAST, property_valuation NULLS LAST, wealth_segment_id NULLS LAST) AS prosperity_id
    FROM coded2 GROUP BY owns_car, property_valuation, wealth_segment_id)
SELECT c.customer_id, c.first_name, c.last_name, c.gender, c.DOB, c.deceased_indicator,
       CAST(a.address_id AS BIGINT) AS address_id, CAST(j.job_id AS BIGINT) AS job_id,
       CAST(p.prosperity_id AS BIGINT) AS prosperity_id
FROM coded2 c
LEFT JOIN address a ON c.address IS NOT DISTINCT FROM a.address AND c.postcode IS NOT DISTINCT FROM a.postcode AND c.state_id IS NOT DISTINCT FROM a.state_id
LEFT JOIN jobs j ON c.job_title IS NOT DISTINCT FROM j.job_title AND c.job_industry_category IS NOT DISTINCT FROM j.job_industry_category
LEFT JOIN pros p ON c.owns_car IS NOT DISTINCT FROM p.owns_car AND c.property_valuation IS NOT DISTINCT FROM p.property_valuation AND c.wealth_segment_id IS NOT DISTINCT FROM p.wealth_segment_id
