WITH firsts AS (
    SELECT *, list_filter(
        actions, lambda a: starts_with(a.action_type, 'offsite_conversion.custom.'))[1] AS custom
    FROM ad_insights
    WHERE ad_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
),
conversions AS (
    SELECT f.*,
           coalesce(l.label, 'custom_' || string_split(custom.action_type, '.')[-1]) AS name,
           TRY_CAST(regexp_extract(custom.value, '^-?\d+(\.\d+)?$') AS DECIMAL(38, 18)) AS times,
           list_filter(action_values, lambda a: a.action_type = custom.action_type)[1].value AS worth
    FROM firsts f
    LEFT JOIN crm_lookups l
        ON l.kind = 'conversion' AND l.code = string_split(custom.action_type, '.')[-1]
)
SELECT ad_id, date_start, age, gender,
       arg_min(name, row_seq) AS conversion_name,
       trunc(coalesce(sum(times), 0))::BIGINT AS conversion_count,
       coalesce(sum(TRY_CAST(regexp_extract(worth, '^-?\d+(\.\d+)?$') AS DOUBLE)), 0) AS conversion_value
FROM conversions
WHERE custom IS NOT NULL
GROUP BY ALL
