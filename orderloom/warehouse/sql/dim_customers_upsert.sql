-- uses: customer_candidates, dim_customers
WITH stored AS (
    SELECT company_norm, row_number() OVER (ORDER BY company_norm) AS stored_key
    FROM customer_candidates WHERE source = 'access' GROUP BY company_norm
)
SELECT coalesce(stored_key,
                (SELECT count(*) FROM stored) + row_number() OVER (PARTITION BY stored_key ORDER BY company_norm))
           AS customer_key,
       customerid, companyname, country, city, region, source, company_norm,
       CASE WHEN stored_key IS NULL THEN 'inserted' WHEN source = 'sql' THEN 'updated' ELSE 'unchanged' END AS action
FROM dim_customers LEFT JOIN stored USING (company_norm)
