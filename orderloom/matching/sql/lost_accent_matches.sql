WITH forms AS (
    SELECT name, lower(regexp_replace(nfc_normalize(name), '[^\P{L}A-Za-z]', '?', 'g')) AS marked,
           trim(regexp_replace(marked, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS form
    FROM (SELECT company_name AS name FROM sql_customers UNION SELECT company FROM access_customers)
)
SELECT customer_id, company_name, intact.name AS access_company
FROM sql_customers
JOIN forms damaged ON damaged.name = company_name
JOIN forms intact ON intact.form = damaged.form
WHERE contains(company_name, '?') AND NOT contains(intact.name, '?')
  AND intact.name IN (SELECT company FROM access_customers)
