-- uses: id_cells, id_spellings
SELECT id_column, c.raw_id, canonical_id, count(*) AS occurrences
FROM id_cells c JOIN id_spellings s ON c.raw_id IS NOT DISTINCT FROM s.raw_id
GROUP BY ALL
