-- uses: customer_candidates
SELECT dense_rank() OVER (ORDER BY company_norm) AS customer_key, *
FROM customer_candidates
QUALIFY row_number() OVER (
    PARTITION BY company_norm ORDER BY source DESC, customerid, companyname, country, city, region
) = 1
