-- uses: person_names
WITH texts AS (
    SELECT unnest([company_name, country]) AS text FROM sql_customers
    UNION SELECT unnest([company, country_region]) FROM access_customers
    UNION SELECT name FROM person_names
), unaccented AS (
    SELECT text, array_to_string(list_transform(
        regexp_extract_all(lower(text), '(?:\p{Latin}\p{M}*)+|\P{Latin}+'),
        lambda run: if(regexp_matches(run, '^\p{Latin}'), strip_accents(run), run)), '') AS folded
    FROM texts
), spelled AS (
    SELECT text, translate(
        folded.replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe').replace('þ', 'th').replace('—', '--'),
        'øłđðı‘’“”–', 'olddi''''""-') AS folded
    FROM unaccented
)
SELECT text, coalesce(trim(regexp_replace(folded, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS match_key
FROM spelled
