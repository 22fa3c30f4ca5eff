-- uses: customer_candidates, dim_customers
SELECT c.source, c.customerid, customer_key, company_norm,
       c.source = d.source AND c.customerid = d.customerid AS is_survivor
FROM customer_candidates c JOIN dim_customers d USING (company_norm)
WHERE c.customerid <> ''
QUALIFY row_number() OVER (PARTITION BY c.source, c.customerid ORDER BY customer_key DESC) = 1
