-- uses: dim_customers
WITH grams AS (
    SELECT name, unnest(trigrams) AS gram, len(trigrams) AS size
    FROM (SELECT company_norm AS name,
                 list_distinct([substring(company_norm, start, 3)
                                FOR start IN range(1, length(company_norm) - 1)]) AS trigrams
          FROM dim_customers WHERE length(company_norm) >= 8)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.8
