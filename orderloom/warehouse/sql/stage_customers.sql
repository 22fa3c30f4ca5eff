-- uses: id_spellings, text_match_keys
SELECT canonical_id AS customer_source_id, nullif(company, '') AS companyname,
       nullif(first_name, '') || ' ' || nullif(last_name, '') AS contactname,
       nullif(address, '') AS address, nullif(city, '') AS city, nullif(state_province, '') AS region,
       nullif(zip_postal_code, '') AS postalcode, nullif(country_region, '') AS country,
       nullif(business_phone, '') AS phone, nullif(fax_number, '') AS fax, coalesce(match_key, '') AS company_norm
FROM access_customers
JOIN id_spellings ON raw_id IS NOT DISTINCT FROM id
LEFT JOIN text_match_keys ON text = company
