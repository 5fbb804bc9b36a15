WITH pieces AS (
    SELECT row_seq, entry.field_key AS field_key,
           CASE WHEN contains(text, ',')
                THEN [regexp_replace(p, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                      FOR p IN string_split(text, ',')]
                ELSE [text] END AS codes
    FROM deals, unnest(custom_fields) AS entries(entry), unnest(entry.field_values) AS texts(text)
),
used AS (
    SELECT row_seq, field_key, unnest(codes) AS code
    FROM pieces
    WHERE field_key IS NOT NULL AND list_bool_and([regexp_full_match(c, '\d+') FOR c IN codes])
),
known AS (SELECT unnest(field_options).id AS code FROM crm_fields)
SELECT u.field_key, u.code, f.field_name, count(*) AS occurrences, min(row_seq) AS first_row_seq
FROM used u
ANTI JOIN known k ON k.code = u.code
LEFT JOIN crm_fields f ON f.entity = 'deal' AND f.field_key = u.field_key
GROUP BY ALL
