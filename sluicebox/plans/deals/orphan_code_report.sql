WITH used AS (
    SELECT deal_id,
           unnest(['funnel_id', 'stage_id', 'owner_id', 'origin_id', 'lost_reason_id', 'contact_id'])
               AS column_name,
           unnest(['funnel', 'stage', 'user', 'origin', 'lost_reason', 'a contact']) AS kind,
           unnest([funnel_id, stage_id, owner_id, origin_id, lost_reason_id, contact_id::VARCHAR])
               AS code
    FROM deals
),
known AS (
    SELECT kind, code FROM crm_lookups
    UNION
    SELECT 'a contact', contact_id::VARCHAR FROM contacts
)
SELECT column_name, code, count(*) AS deal_rows, count(DISTINCT deal_id) AS deals
FROM used ANTI JOIN known USING (kind, code)
WHERE code IS NOT NULL
GROUP BY ALL
