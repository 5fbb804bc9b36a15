WITH current_deals AS (
    SELECT * FROM deals
    WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY update_time DESC NULLS LAST, row_seq DESC) = 1
),
waiting AS (
    SELECT stage_id AS code, count(*) AS deals, sum(amount) AS amount
    FROM current_deals
    WHERE status = 'open'
    GROUP BY stage_id
)
SELECT code AS stage_code, parent_code AS funnel_code, order_nr,
       (row_number() OVER funnel)::INT AS stage_no,
       count(*) OVER (PARTITION BY parent_code, order_nr) > 1 AS duplicate_order,
       CASE WHEN order_nr - lag(order_nr) OVER funnel > 1
            THEN lag(order_nr) OVER funnel || '-' || order_nr END AS gap,
       coalesce(deals, 0) AS open_deals,
       coalesce(amount, 0) AS open_amount
FROM crm_lookups LEFT JOIN waiting USING (code)
WHERE kind = 'stage' AND parent_code IS NOT NULL AND order_nr IS NOT NULL
WINDOW funnel AS (PARTITION BY parent_code ORDER BY order_nr, code)
