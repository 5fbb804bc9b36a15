WITH entries AS (
    SELECT f.* EXCLUDE (props), position, entry.name AS name, entry.value AS value
    FROM deal_fragments f, unnest(props) WITH ORDINALITY AS listed(entry, position)
),
latest AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY tenant, object_id, name ORDER BY row_seq DESC, position DESC) = 1
),
tenants AS (
    SELECT tenant,
           count(DISTINCT object_id) AS objects,
           count(DISTINCT object_id) FILTER (starts_with(name, 'utm_') AND value <> '') AS with_utm,
           list(DISTINCT name) AS sent,
           ['amount', 'closedate', 'createdate', 'dealname', 'dealstage',
            'utm_campaign', 'utm_medium', 'utm_source'] AS requested
    FROM (SELECT DISTINCT tenant, object_id FROM deal_fragments)
    LEFT JOIN latest USING (tenant, object_id)
    GROUP BY tenant
)
SELECT tenant, objects, with_utm, 100 * with_utm / objects AS utm_percent,
       [name FOR name IN requested IF list_contains(sent, name)] AS available,
       [name FOR name IN requested IF NOT list_contains(sent, name)] AS unavailable
FROM tenants
