-- uses: dim_customers
WITH names AS (SELECT company_norm AS name, length(company_norm) AS size FROM dim_customers WHERE size >= 8),
-- DuckDB measures edits in bytes, so each pair's characters are first numbered within the pair.
near AS (
    SELECT a.name AS name_a, b.name AS name_b, list_distinct(string_split(a.name || b.name, '')) AS letters
    FROM names a JOIN names b ON b.size BETWEEN a.size - 2 AND a.size + 2 AND a.name < b.name
    WHERE levenshtein(a.name, b.name) <= 8
)
SELECT name_a, name_b, levenshtein(
    array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(name_a, '')], ''),
    array_to_string([chr(list_position(letters, letter)) FOR letter IN string_split(name_b, '')], '')
)::INTEGER AS distance
FROM near WHERE distance <= 2
