-- returns: team_revenue DOUBLE
WITH RECURSIVE teams (lead, member) AS (
    SELECT employee_id, employee_id FROM sql_employees
    UNION
    SELECT lead, employee_id FROM teams JOIN sql_employees ON reports_to = member
), priced AS (
    SELECT order_id, sum(unit_price::DECIMAL(19, 4) * quantity) AS revenue FROM sql_order_details GROUP BY ALL
)
SELECT lead AS employee_id, count(DISTINCT member) AS team_size, count(order_id) FILTER (member = lead) AS own_orders,
       count(order_id) AS team_orders, count(shipped_date) AS team_delivered, coalesce(sum(revenue), 0) AS team_revenue
FROM teams LEFT JOIN sql_orders ON sql_orders.employee_id = member LEFT JOIN priced USING (order_id)
GROUP BY lead
