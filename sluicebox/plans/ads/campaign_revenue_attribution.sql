WITH current_deals AS (
    SELECT * FROM deals
    WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY update_time DESC NULLS LAST, row_seq DESC) = 1
),
addresses AS (
    SELECT DISTINCT tenant, contact_id,
           lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS address
    FROM contacts, unnest(emails) AS listed(email)
),
touches AS (
    SELECT e.*, a.contact_id
    FROM webhook_events e
    JOIN addresses a ON a.tenant = e.tenant
        AND a.address = lower(regexp_replace(e.email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    WHERE campaign_name <> '' AND address NOT IN ('', 'sem.email@nenhum.example')
)
SELECT deal_id, d.tenant, amount,
       first(event_id ORDER BY occurred_at DESC, event_id DESC) AS event_id,
       first(campaign_name ORDER BY occurred_at DESC, event_id DESC) AS campaign_name,
       count(DISTINCT event_id) AS touches
FROM current_deals d
LEFT JOIN touches t
    ON t.tenant = d.tenant AND t.contact_id = d.contact_id AND t.occurred_at <= d.close_time
WHERE status = 'won'
GROUP BY deal_id, d.tenant, amount
