-- uses: id_spellings, text_match_keys
SELECT canonical_id AS employee_source_id, nullif(first_name, '') AS firstname, nullif(last_name, '') AS lastname,
       nullif(job_title, '') AS title, nullif(address, '') AS address, nullif(city, '') AS city,
       nullif(state_province, '') AS region, nullif(zip_postal_code, '') AS postalcode,
       nullif(country_region, '') AS country, nullif(notes, '') AS notes, coalesce(match_key, '') AS emp_norm
FROM access_employees
JOIN id_spellings ON raw_id IS NOT DISTINCT FROM id
LEFT JOIN text_match_keys ON text = nullif(first_name, '') || ' ' || nullif(last_name, '')
