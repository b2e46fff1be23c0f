-- Cleaned customer rows that have all required values and whose id no other cleaned row has.
WITH t AS (
    SELECT customer_id, DOB, property_valuation,
           regexp_replace(first_name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS first_name,
           regexp_replace(last_name, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS last_name,
           regexp_replace(gender, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS gender,
           regexp_replace(job_title, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS job_title,
           regexp_replace(job_industry_category, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS job_industry_category,
           regexp_replace(wealth_segment, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS wealth_segment,
           regexp_replace(deceased_indicator, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS deceased_indicator,
           regexp_replace(owns_car, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS owns_car,
           regexp_replace(address, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS address,
           regexp_replace(postcode, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS postcode,
           regexp_replace(state, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS state,
           regexp_replace(country, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country
    FROM shoppers
),
m AS (
    SELECT customer_id, DOB, property_valuation,
           CASE WHEN lower(first_name) NOT IN ('', 'n/a') THEN first_name END AS first_name,
           CASE WHEN lower(last_name) NOT IN ('', 'n/a') THEN last_name END AS last_name,
           CASE WHEN lower(gender) NOT IN ('', 'n/a') THEN gender END AS gender,
           CASE WHEN lower(job_title) NOT IN ('', 'n/a') THEN job_title END AS job_title,
           CASE WHEN lower(job_industry_category) NOT IN ('', 'n/a') THEN job_industry_category END AS job_industry_category,
           CASE WHEN lower(wealth_segment) NOT IN ('', 'n/a') THEN wealth_segment END AS wealth_segment,
           CASE WHEN lower(deceased_indicator) NOT IN ('', 'n/a') THEN deceased_indicator END AS deceased_indicator,
           CASE WHEN lower(owns_car) NOT IN ('', 'n/a') THEN owns_car END AS owns_car,
           CASE WHEN lower(address) NOT IN ('', 'n/a') THEN address END AS address,
           CASE WHEN lower(postcode) NOT IN ('', 'n/a') THEN postcode END AS postcode,
           CASE WHEN lower(state) NOT IN ('', 'n/a') THEN state END AS state,
           CASE WHEN lower(country) NOT IN ('', 'n/a') THEN country END AS country
    FROM t
),
c AS (
    SELECT DISTINCT customer_id, first_name, last_name,
           CASE WHEN lower(gender) IN ('f', 'femal', 'female') THEN 'Female' WHEN lower(gender) IN ('m', 'male') THEN 'Male' ELSE 'U' END AS gender,
           CASE WHEN DOB >= DATE '1900-01-01' THEN DOB END AS DOB, job_title, job_industry_category, wealth_segment,
           deceased_indicator, owns_car, address, postcode,
           CASE state WHEN 'Northern' THEN 'NRT' WHEN 'Southern' THEN 'STH' ELSE state END AS state, country, property_valuation
    FROM m
)
SELECT * FROM (SELECT * FROM c QUALIFY COUNT(*) OVER (PARTITION BY customer_id) = 1)
WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND wealth_segment IS NOT NULL AND deceased_indicator IS NOT NULL AND owns_car IS NOT NULL AND address IS NOT NULL AND postcode IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND property_valuation IS NOT NULL
