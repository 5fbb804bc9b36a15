WITH verdicts AS (
    SELECT tenant,
           count(*) FILTER (regexp_full_match(channel, '\d+(\.\d*)?')) > count(*) / 2
           AND count(*) FILTER (NOT regexp_full_match(channel_id, '\d+(\.\d*)?')) > count(*) / 2
               AS swapped
    FROM deals
    GROUP BY tenant
)
SELECT row_seq, tenant,
       if(swapped, d.channel_id, d.channel) AS channel,
       if(swapped, d.channel, d.channel_id) AS channel_id,
       swapped
FROM deals d JOIN verdicts USING (tenant)
