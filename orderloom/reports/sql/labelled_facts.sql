-- uses: fact_orders, dim_customers, dim_employees
SELECT f.*, year(date)::INTEGER AS year, if(delivered = 1, 'Delivered', 'Not Delivered') AS status,
       company_norm, companyname AS client, c.country, emp_norm,
       nullif(array_to_string(list_transform(
           regexp_extract_all(emp_norm, '\p{L}+|\P{L}+'), lambda run: upper(run[1]) || run[2:]), ''), '') AS employee
FROM fact_orders f JOIN dim_customers c USING (customer_key) JOIN dim_employees USING (employee_key)
