WITH current_deals AS (
    SELECT * FROM deals
    WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY update_time DESC NULLS LAST, row_seq DESC) = 1
)
SELECT deal_id, row_seq, tenant, status, stage_id, amount, update_time FROM current_deals
