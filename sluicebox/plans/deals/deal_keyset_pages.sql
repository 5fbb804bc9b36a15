WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY tenant ORDER BY deal_id) - 1) // 200 + 1 AS page_no
    FROM (SELECT DISTINCT tenant, deal_id FROM deals WHERE deal_id IS NOT NULL)
)
SELECT tenant, page_no,
       lag(max(deal_id)) OVER (PARTITION BY tenant ORDER BY page_no) AS after_id,
       min(deal_id) AS first_id, max(deal_id) AS last_id, count(*) AS id_count
FROM numbered
GROUP BY tenant, page_no
