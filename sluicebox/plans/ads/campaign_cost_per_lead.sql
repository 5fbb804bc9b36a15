WITH insights AS (
    SELECT DISTINCT * EXCLUDE (row_seq) REPLACE (
        [[a.action_type, a.value] FOR a IN coalesce(actions, [])] AS actions,
        [[a.action_type, a.value] FOR a IN coalesce(action_values, [])] AS action_values,
        [[a.action_type, a.value] FOR a IN coalesce(cost_per_action_type, [])]
            AS cost_per_action_type)
    FROM ad_insights
),
sides AS (
    SELECT campaign_name, date_start AS day,
           TRY_CAST(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DOUBLE) AS social
    FROM insights
    UNION ALL BY NAME
    SELECT campaign_name, report_date AS day, cost_micros / 1e6 AS search
    FROM (SELECT DISTINCT * EXCLUDE (row_seq) FROM search_ad_rows WHERE report = 'campaign')
    UNION ALL BY NAME
    SELECT campaign_name, timezone('UTC', coalesce(occurred_at, received_at))::DATE AS day, event_id
    FROM webhook_events
    WHERE event_type = 'converted'
)
SELECT campaign_name,
       date_trunc('month', day)::DATE AS month_start,
       coalesce(sum(social), 0) AS social_spend,
       coalesce(sum(search), 0) AS search_spend,
       count(DISTINCT event_id) AS leads,
       (social_spend + search_spend) / nullif(leads, 0) AS cost_per_lead
FROM sides
WHERE campaign_name <> ''
GROUP BY campaign_name, month_start
