WITH present AS (
    SELECT * FROM search_ad_rows
    WHERE report = 'geographic_view' AND location_type = 'LOCATION_OF_PRESENCE'
),
names AS (
    SELECT row_seq, priority,
           [regexp_replace(piece, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            FOR piece IN string_split(coalesce(nullif(label, ''), nullif(place, ''), 'N/A'), ',')] AS p
    FROM (SELECT row_seq, unnest([geo_city, geo_region]) AS place, unnest([1, 2]) AS priority
          FROM present)
    LEFT JOIN crm_lookups ON kind = 'geo' AND active AND code = string_split(place, '/')[-1]
),
parts AS (
    SELECT row_seq, priority,
           CASE WHEN len(p) >= 3 THEN p
                WHEN len(p) = 1 THEN ['N/A', 'N/A', p[1]]
                WHEN starts_with(p[1], 'State of') THEN ['N/A', p[1], p[2]]
                ELSE [p[1], 'N/A', p[2]] END AS part,
           part[1] AS city, regexp_replace(part[2], '^State of ', '') AS state, part[3] AS country
    FROM names
),
places AS (
    SELECT row_seq,
           coalesce(arg_min(nullif(city, 'N/A'), priority), 'N/A') AS city,
           coalesce(arg_min(nullif(state, 'N/A'), priority), 'N/A') AS state,
           coalesce(arg_min(nullif(country, 'N/A'), priority), 'N/A') AS country
    FROM parts
    GROUP BY row_seq
)
SELECT row_seq, report_date, account_id, campaign_name, ad_group_name, city, state, country,
       coalesce(impressions, 0) AS impressions,
       coalesce(clicks, 0) AS clicks,
       round(coalesce(cost_micros, 0) * 0.000001, 2)::DECIMAL(18, 2) AS spend
FROM present JOIN places USING (row_seq)
