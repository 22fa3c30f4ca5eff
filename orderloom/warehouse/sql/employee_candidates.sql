-- uses: person_names, id_spellings, text_match_keys
SELECT if(source = 'sql', id, canonical_id) AS employeeid, name, nullif(title, '') AS title,
       nullif(country, '') AS country, source, coalesce(match_key, '') AS emp_norm
FROM person_names
LEFT JOIN id_spellings ON raw_id IS NOT DISTINCT FROM id
LEFT JOIN text_match_keys ON text = name
