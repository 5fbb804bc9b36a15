WITH done AS (
    SELECT 'social' AS channel, account_id, date_start AS pending_date FROM ad_insights
    UNION
    SELECT 'search', account_id, report_date FROM search_ad_rows
)
SELECT channel, account_id,
       unnest(generate_series(DATE '2025-01-01', DATE '2025-04-02', INTERVAL 1 DAY))::DATE
           AS pending_date
FROM (SELECT DISTINCT channel, account_id FROM done)
EXCEPT
SELECT * FROM done
