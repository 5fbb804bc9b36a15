SELECT date_start, account_id, 1 AS run_no,
       count(*) AS source_rows,
       coalesce(sum(TRY_CAST(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DOUBLE)), 0) AS totalcost
FROM ad_insights
WHERE ad_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
  AND date_start BETWEEN DATE '2025-01-01' AND DATE '2025-04-02'
GROUP BY date_start, account_id
