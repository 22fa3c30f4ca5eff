-- uses: top_employees, top_countries
SELECT panel, (count(*) OVER (PARTITION BY panel) + 1 - place)::INTEGER AS position, label, value
FROM (SELECT 'employees' AS panel, position AS place, employee AS label, revenue::DOUBLE AS value FROM top_employees
      UNION ALL SELECT 'countries', position, country, order_count FROM top_countries)
WHERE place <= 8
