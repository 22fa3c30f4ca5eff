-- uses: stage_customers, text_match_keys
SELECT customer_id AS customerid, nullif(company_name, '') AS companyname, nullif(country, '') AS country,
       nullif(city, '') AS city, nullif(region, '') AS region, 'sql' AS source, coalesce(match_key, '') AS company_norm
FROM sql_customers LEFT JOIN text_match_keys ON text = company_name
UNION ALL
SELECT customer_source_id, companyname, country, city, region, 'access', company_norm FROM stage_customers
