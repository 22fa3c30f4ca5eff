SELECT 'sql' AS source, employee_id::VARCHAR AS id, nullif(first_name, '') || ' ' || nullif(last_name, '') AS name,
       title, country
FROM sql_employees
UNION ALL
SELECT 'access', id, nullif(first_name, '') || ' ' || nullif(last_name, ''), job_title, country_region
FROM access_employees
