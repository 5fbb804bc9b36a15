SELECT date_start, account_id,
       CASE WHEN date_start < DATE '2025-02-15' THEN 1 ELSE 2 END AS run_no,
       count(*) AS source_rows,
       coalesce(sum(TRY_CAST(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DOUBLE)), 0) AS totalcost
FROM ad_insights
WHERE ad_id IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
  AND date_start BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
  AND (date_start >= DATE '2025-02-15' OR coalesce(
      row_seq < (SELECT min(row_seq) FROM ad_insights WHERE date_start >= DATE '2025-02-15'), true))
GROUP BY ALL
