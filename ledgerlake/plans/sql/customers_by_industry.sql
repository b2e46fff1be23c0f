-- Customers per job industry; NULL and 'n/a' together as n\a; largest first.
WITH s AS (SELECT DISTINCT * FROM shoppers)
SELECT COALESCE(NULLIF(job_industry_category, 'n/a'), 'n\a') AS job_industry_category,
       CAST(COUNT(*) AS BIGINT) AS num_customers
FROM s
GROUP BY NULLIF(job_industry_category, 'n/a')
ORDER BY num_customers DESC, job_industry_category
