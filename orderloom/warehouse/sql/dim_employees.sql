-- uses: employee_candidates
SELECT dense_rank() OVER (ORDER BY emp_norm) AS employee_key, *
FROM employee_candidates
QUALIFY row_number() OVER (PARTITION BY emp_norm ORDER BY source DESC, employeeid, name, title, country) = 1
