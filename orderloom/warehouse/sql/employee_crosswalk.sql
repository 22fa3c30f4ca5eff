-- uses: employee_candidates, dim_employees
WITH ids AS (
    SELECT c.source, c.employeeid, employee_key, emp_norm
    FROM employee_candidates c JOIN dim_employees USING (emp_norm)
    WHERE c.employeeid <> ''
    QUALIFY row_number() OVER (PARTITION BY c.source, c.employeeid ORDER BY employee_key DESC) = 1
)
SELECT ids.*, coalesce(other.employee_key <> ids.employee_key, false) AS collides
FROM ids LEFT JOIN ids other ON other.employeeid = ids.employeeid AND other.source <> ids.source
