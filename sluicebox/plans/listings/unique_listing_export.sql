WITH coded AS (
    SELECT *,
           CASE WHEN codigo NOT IN ('null', 'NULL', 'Null', 'None', 'NA', 'N/A', 'n/a', 'NaN', 'nan')
                THEN nullif(regexp_replace(codigo, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '')
           END AS code
    FROM listings
)
SELECT * EXCLUDE (code), count(*) OVER listing AS copies
FROM coded
WINDOW listing AS (PARTITION BY tenant, code, CASE WHEN code IS NULL THEN row_seq END)
QUALIFY row_seq = min(row_seq) OVER listing
