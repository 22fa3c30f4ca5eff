WITH trimmed AS (
    SELECT raw_text, count(*) AS occurrences,
           regexp_replace(raw_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM (SELECT unnest([order_date, shipped_date, paid_date]) AS raw_text FROM access_orders)
    GROUP BY raw_text
)
SELECT raw_text,
       CASE WHEN regexp_full_match(text, '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]\d\d:\d\d:\d\d)?')
            THEN try_strptime(replace(text, 'T', ' '),
                              ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
       END AS parsed,
       occurrences
FROM trimmed
