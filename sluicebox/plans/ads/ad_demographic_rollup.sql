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
),
reported AS (
    SELECT *, [
        'lead',
        'offsite_conversion.fb_pixel_lead',
        'onsite_conversion.lead_grouped',
        'onsite_conversion.messaging_conversation_started_7d',
        'post_engagement',
        'post_reaction'
    ] AS types
    FROM conversions
),
texts AS (
    SELECT *, [
        [clicks, impressions, reach, spend, worth, ctr, frequency],
        [list_filter(actions, lambda a: a.action_type = t)[1].value FOR t IN types],
        [list_filter(cost_per_action_type, lambda a: a.action_type = t)[1].value FOR t IN types]
    ] AS texts
    FROM reported
),
metrics AS (
    SELECT *,
           [[coalesce(TRY_CAST(regexp_extract(t, '^-?\d+(\.\d+)?$') AS DOUBLE), 0) FOR t IN part]
            FOR part IN texts] AS numbers,
           numbers[1] AS plain, numbers[2] AS counts, numbers[3] AS costs
    FROM texts
)
SELECT date_start, account_id, ad_id, age, gender,
       arg_min(account_name, row_seq) AS account_name,
       arg_min(ad_name, row_seq) AS ad_name,
       arg_min(adset_name, row_seq) AS adset_name,
       arg_min(campaign_name, row_seq) AS campaign_name,
       arg_min(objective, row_seq) AS objective,
       arg_min(name, row_seq) AS conversion_name,
       count(*) AS source_rows,
       trunc(sum(plain[1]))::BIGINT AS clicks,
       trunc(sum(plain[2]))::BIGINT AS impressions,
       trunc(sum(plain[3]))::BIGINT AS reach,
       trunc(sum(counts[1]))::BIGINT AS actions_lead,
       trunc(sum(counts[2]))::BIGINT AS actions_offsite_conversion_fb_pixel_lead,
       trunc(sum(counts[3]))::BIGINT AS actions_onsite_conversion_lead_grouped,
       trunc(sum(counts[4]))::BIGINT AS actions_onsite_conversion_messaging_conversation_started_7d,
       trunc(sum(counts[5]))::BIGINT AS actions_post_engagement,
       trunc(sum(counts[6]))::BIGINT AS actions_post_reaction,
       trunc(coalesce(sum(times), 0))::BIGINT AS conversion_count,
       sum(plain[4]) AS totalcost,
       sum(plain[5]) AS conversion_value,
       avg(plain[6]) AS ctr,
       avg(plain[7]) AS frequency,
       avg(costs[1]) AS cost_per_action_type_lead,
       avg(costs[2]) AS cost_per_action_type_offsite_conversion_fb_pixel_lead,
       avg(costs[3]) AS cost_per_action_type_onsite_conversion_lead_grouped,
       avg(costs[4]) AS cost_per_action_type_onsite_conversion_messaging_conversation_started_7d,
       avg(costs[5]) AS cost_per_action_type_post_engagement,
       avg(costs[6]) AS cost_per_action_type_post_reaction
FROM metrics
GROUP BY date_start, account_id, ad_id, age, gender
