-- uses: customer_candidates, dim_customers
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY source DESC, customerid, companyname, country, city, region) AS place
    FROM customer_candidates
), best AS (
    SELECT company_norm, any_value(country ORDER BY place) AS country, any_value(city ORDER BY place) AS city,
           any_value(region ORDER BY place) AS region
    FROM ranked GROUP BY company_norm
)
SELECT customer_key, company_norm, companyname, b.country, b.city, b.region,
       (list_count([b.country, b.city, b.region]) - list_count([d.country, d.city, d.region]))::INTEGER AS filled_fields
FROM dim_customers d JOIN best b USING (company_norm)
WHERE company_norm <> ''
