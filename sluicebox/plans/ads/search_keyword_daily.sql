WITH keywords AS (
    SELECT DISTINCT account_id, ad_group_id, report_date, keyword AS keyword_text
    FROM search_ad_rows
    WHERE report = 'keyword_view' AND keyword IS NOT NULL
),
terms AS (
    SELECT account_id, ad_group_id, report_date, keyword AS keyword_text, search_term AS top_term
    FROM search_ad_rows
    WHERE report = 'search_term_view'
    QUALIFY row_number() OVER (PARTITION BY account_id, ad_group_id, report_date, keyword
                               ORDER BY coalesce(impressions, 0) DESC, row_seq) = 1
),
exported AS (
    SELECT g.* REPLACE ('ACTIVE' AS campaign_status),
           coalesce(keyword_text, 'NO_KEYWORDS') AS keyword_text, top_term
    FROM search_ad_rows g
    LEFT JOIN keywords USING (account_id, ad_group_id, report_date)
    LEFT JOIN terms USING (account_id, ad_group_id, report_date, keyword_text)
    WHERE report = 'ad_group' AND channel_type = 'SEARCH'
    UNION ALL BY NAME
    SELECT * FROM search_ad_rows WHERE report = 'campaign' AND channel_type <> 'SEARCH'
)
SELECT row_seq, report_date, account_id, campaign_id, campaign_name, campaign_status, channel_type,
       ad_group_id, ad_group_name, keyword_text, top_term AS search_term,
       coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks,
       round(coalesce(cost_micros, 0) * 0.000001, 2)::DECIMAL(18, 2) AS spend,
       if(isfinite(conversions), conversions, 0)::VARCHAR::DECIMAL(38, 20)::DECIMAL(18, 2)
           AS conversions,
       (if(isfinite(ctr), ctr, 0)::VARCHAR::DECIMAL(34, 20) * 100)::DECIMAL(18, 2) || '%' AS ctr
FROM exported
