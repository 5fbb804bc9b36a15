WITH versions AS (
    SELECT deal_id, update_time, tenant, stage_id, status
    FROM deals
    WHERE deal_id IS NOT NULL AND update_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id, update_time ORDER BY row_seq DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY update_time)
            - row_number() OVER (PARTITION BY deal_id, stage_id, status ORDER BY update_time) AS run
    FROM versions
), stays AS (
    SELECT deal_id, stage_id, status, first(tenant ORDER BY update_time) AS tenant,
           min(update_time) AS entered_at, count(*) AS versions
    FROM runs
    GROUP BY deal_id, stage_id, status, run
)
SELECT deal_id, (row_number() OVER in_time)::INTEGER AS stay_no, tenant, stage_id,
       coalesce(label, stage_id) AS stage_name, status,
       lag(stage_id) OVER in_time AS previous_stage_id, entered_at,
       lead(entered_at) OVER in_time AS left_at,
       (epoch_us(lead(entered_at) OVER in_time) - epoch_us(entered_at)) // 1000000 AS stay_seconds,
       versions
FROM stays LEFT JOIN crm_lookups ON kind = 'stage' AND code = stage_id
WINDOW in_time AS (PARTITION BY deal_id ORDER BY entered_at)
