-- uses: person_names, text_match_keys
SELECT name, match_key, count(*) AS occurrences
FROM (SELECT name FROM person_names
      UNION ALL SELECT company_name FROM sql_customers
      UNION ALL SELECT company FROM access_customers)
JOIN text_match_keys ON text = name
WHERE name <> ''
GROUP BY ALL
