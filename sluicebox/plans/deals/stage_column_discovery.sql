WITH candidates AS (
    SELECT DISTINCT tenant,
           unnest(range(6)) AS priority,
           unnest(['funnel_id', 'owner_id', 'stage_id', 'lost_reason_id', 'channel_id',
                   'products_count']) AS column_name,
           unnest([funnel_id, owner_id, stage_id, lost_reason_id, channel_id,
                   products_count::VARCHAR]) AS cell
    FROM deals
),
overlap AS (
    SELECT tenant, priority, column_name, count(cell) AS distinct_values, count(code) AS matches,
           matches / nullif(distinct_values, 0) AS ratio,
           coalesce(matches >= 3 OR ratio > 0.2, false) AS qualifies
    FROM candidates LEFT JOIN crm_lookups ON kind = 'stage' AND code = cell
    GROUP BY tenant, priority, column_name
)
SELECT * EXCLUDE (priority),
       qualifies AND row_number() OVER (PARTITION BY tenant, qualifies ORDER BY priority) = 1 AS chosen
FROM overlap
