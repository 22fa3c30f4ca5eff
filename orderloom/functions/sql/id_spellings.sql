-- uses: id_cells
WITH trimmed AS (
    SELECT DISTINCT raw_id, regexp_replace(raw_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM id_cells
)
SELECT raw_id, coalesce(
    CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trunc(try_cast(text AS DECIMAL(38, 18))) AS BIGINT)::VARCHAR END,
    text, '') AS canonical_id
FROM trimmed
