-- uses: dim_customers, text_match_keys
WITH RECURSIVE phones AS (
    SELECT DISTINCT match_key AS member, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (SELECT company_name AS text, phone FROM sql_customers
          UNION SELECT company, business_phone FROM access_customers)
    JOIN text_match_keys USING (text)
    WHERE member NOT IN ('', 'unknown', 'na') AND length(digits) >= 7 AND replace(digits, digits[1], '') <> ''
), reach (company_norm, other) AS (
    SELECT company_norm, company_norm FROM dim_customers
    UNION
    SELECT company_norm, b.member FROM reach JOIN phones a ON a.member = other JOIN phones b USING (digits)
)
SELECT company_norm, min(other) AS cluster_name, count(*) AS cluster_size FROM reach GROUP BY ALL
