-- uses: customer_candidates, dim_customers
SELECT customer_key, company_norm, d.source AS kept_source, d.customerid AS kept_id,
       count(*) FILTER (c.source = 'sql') AS sql_records, count(*) FILTER (c.source = 'access') AS access_records,
       count(DISTINCT c.companyname) AS spellings, count(DISTINCT c.country) AS countries,
       count(DISTINCT c.city) AS cities
FROM dim_customers d JOIN customer_candidates c USING (company_norm)
GROUP BY ALL HAVING count(*) > 1
