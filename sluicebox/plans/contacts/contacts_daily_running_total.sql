WITH dated AS (
    SELECT tenant,
           CASE WHEN date_added NOT LIKE '0000%' AND regexp_full_match(date_added,
               '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
           THEN TRY_CAST(date_added[:10] AS DATE) END AS day
    FROM contacts
)
SELECT tenant, coalesce(day::VARCHAR, 'unknown') AS added_day, count(*) AS contacts,
       (sum(count(*)) OVER (PARTITION BY tenant ORDER BY day NULLS LAST))::BIGINT AS running_total,
       min(day) OVER (PARTITION BY tenant) AS first_day,
       max(day) OVER (PARTITION BY tenant) AS last_day
FROM dated
WHERE day IS NULL OR day >= DATE '2024-07-01'
GROUP BY tenant, day
