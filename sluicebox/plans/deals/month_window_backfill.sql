WITH RECURSIVE added AS (
    SELECT tenant, deal_id, timezone('UTC', add_time)::DATE AS day FROM deals
),
starts(tenant, window_no, window_start) AS (
    SELECT tenant, 1, min(day) FROM added GROUP BY tenant HAVING min(day) <= DATE '2025-03-31'
    UNION ALL
    SELECT tenant, window_no + 1, (window_start + INTERVAL 3 MONTH)::DATE + 1
    FROM starts
    WHERE (window_start + INTERVAL 3 MONTH)::DATE < DATE '2025-03-31'
),
planned AS (
    SELECT *, least((window_start + INTERVAL 3 MONTH)::DATE, DATE '2025-03-31') AS window_end
    FROM starts
)
SELECT p.*, count(DISTINCT deal_id) AS deals
FROM planned p
LEFT JOIN added a ON a.tenant = p.tenant AND day BETWEEN window_start AND window_end
GROUP BY ALL
