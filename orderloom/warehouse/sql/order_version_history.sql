WITH states AS (
    SELECT order_id, update_id, changed_at, is_deleted, customer_id, employee_id, order_date, shipped_date
    FROM sql_order_updates
    UNION SELECT order_id, NULL, NULL, false, customer_id, employee_id, order_date, shipped_date FROM sql_orders
), opening AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY (is_deleted, customer_id, employee_id, order_date, shipped_date)
        IS DISTINCT FROM lag((is_deleted, customer_id, employee_id, order_date, shipped_date)) OVER in_time
)
SELECT order_id, row_number() OVER in_time AS version, update_id, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, is_deleted, customer_id, employee_id, order_date, shipped_date
FROM opening
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, update_id)
