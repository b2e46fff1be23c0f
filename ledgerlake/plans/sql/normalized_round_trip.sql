-- Distinct customer sheet rows with the 'n/a' industry as NULL: what normalizing and joining back rebuilds.
SELECT DISTINCT customer_id, first_name, last_name, gender, DOB, job_title,
       NULLIF(job_industry_category, 'n/a') AS job_industry_category, wealth_segment, deceased_indicator,
       owns_car, address, postcode, state, country, property_valuation
FROM shoppers
