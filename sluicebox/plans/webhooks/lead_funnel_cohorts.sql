WITH steps AS (
    SELECT tenant, event_type, epoch_us(coalesce(occurred_at, received_at)) AS time,
           lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS address
    FROM webhook_events
    WHERE address NOT IN ('', 'sem.email@nenhum.example')
), converted AS (
    SELECT *, min(time) FILTER (event_type = 'converted') OVER (PARTITION BY tenant, address)
                  AS entered
    FROM steps
), qualified AS (
    SELECT *, min(time) FILTER (event_type = 'opportunity' AND time >= entered)
                  OVER (PARTITION BY tenant, address) AS opportunity
    FROM converted
    WHERE entered IS NOT NULL
), leads AS (
    SELECT tenant, entered, opportunity,
           min(time) FILTER (event_type = 'sale' AND time >= opportunity) AS sale
    FROM qualified
    GROUP BY tenant, address, entered, opportunity
)
SELECT tenant, date_trunc('month', make_timestamp(entered))::DATE AS cohort_month,
       count(*) AS leads, count(opportunity) AS opportunities, count(sale) AS sales,
       100 * count(sale) / count(*) AS sale_percent,
       avg((sale - entered) / 86400e6) AS mean_days_to_sale
FROM leads
GROUP BY ALL
