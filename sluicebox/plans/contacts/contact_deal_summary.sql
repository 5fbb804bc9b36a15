WITH current_deals AS (
    SELECT * FROM deals
    WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY update_time DESC NULLS LAST, row_seq DESC) = 1
),
outcomes AS (
    SELECT *, CASE status WHEN 'won' THEN 'Won' WHEN 'lost' THEN 'Lost' ELSE 'Open' END AS outcome
    FROM current_deals
)
SELECT contact_id,
       count(deal_id) AS deals_count,
       count(*) FILTER (outcome = 'Won') AS won_deals_count,
       count(*) FILTER (outcome = 'Lost') AS lost_deals_count,
       count(*) FILTER (outcome = 'Open') AS open_deals_count,
       count(close_time) AS closed_deals_count,
       coalesce(string_agg(deal_id::VARCHAR, '; ' ORDER BY deal_id), '') AS deal_ids,
       coalesce(string_agg(outcome, '; ' ORDER BY deal_id), '') AS deal_win_statuses
FROM (SELECT DISTINCT contact_id FROM contacts WHERE contact_id IS NOT NULL)
LEFT JOIN outcomes USING (contact_id)
GROUP BY contact_id
