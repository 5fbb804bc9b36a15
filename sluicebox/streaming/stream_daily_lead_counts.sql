SELECT tenant,
       timezone('UTC', coalesce(occurred_at, received_at))::DATE AS event_day,
       coalesce(event_type, 'unknown') AS event_type,
       count(*) AS events,
       count(*) FILTER (epoch_us(received_at) - epoch_us(occurred_at) > 86400000000) AS late_events,
       max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM webhook_events)
GROUP BY 1, 2, 3
