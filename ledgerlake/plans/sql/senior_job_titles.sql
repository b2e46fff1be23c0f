-- Titles of IT 'Senior...' and Financial Services 'Lead...' customers older than 35 on 2019-01-01.
WITH s AS (SELECT DISTINCT * FROM shoppers),
aged AS (
    SELECT job_title, job_industry_category,
           YEAR(DATE '2019-01-01') - YEAR(DOB)
             - CASE WHEN MONTH(DATE '2019-01-01') * 100 + DAY(DATE '2019-01-01') < MONTH(DOB) * 100 + DAY(DOB)
                    THEN 1 ELSE 0 END AS age
    FROM s WHERE DOB IS NOT NULL
)
SELECT job_title FROM aged
WHERE ((job_industry_category = 'IT' AND starts_with(job_title, 'Senior'))
    OR (job_industry_category = 'Financial Services' AND starts_with(job_title, 'Lead')))
  AND age > 35
