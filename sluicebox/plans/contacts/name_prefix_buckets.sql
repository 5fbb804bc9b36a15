WITH kept AS (
    SELECT tenant, upper(regexp_extract(full_name, '^[\t-\r\x85\pZ]*([A-Za-z0-9]{2})', 1)) AS prefix
    FROM contacts
    WHERE contact_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY row_seq) = 1
)
SELECT tenant, coalesce(nullif(prefix, ''), 'other') AS name_bucket, count(*) AS contacts,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY tenant) AS share,
       count(*) > 10000 AS over_limit
FROM kept
GROUP BY tenant, name_bucket
