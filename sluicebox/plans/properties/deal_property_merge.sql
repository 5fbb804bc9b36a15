WITH entries AS (
    SELECT f.* EXCLUDE (props), position, entry.name AS name, entry.value AS value
    FROM deal_fragments f, unnest(props) WITH ORDINALITY AS listed(entry, position)
),
latest AS (
    SELECT * FROM entries
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, name ORDER BY row_seq DESC, position DESC) = 1
),
objects AS (
    SELECT object_id, arg_max(tenant, row_seq) AS tenant, count(*) AS fragments
    FROM deal_fragments
    GROUP BY object_id
)
SELECT o.*, count(name) AS property_count,
       max(value) FILTER (name = 'dealname') AS dealname,
       max(value) FILTER (name = 'amount') AS amount,
       max(value) FILTER (name = 'createdate') AS createdate,
       max(value) FILTER (name = 'dealstage') AS dealstage,
       max(value) FILTER (name = 'owner_id') AS owner_id,
       max(value) FILTER (name = 'utm_source') AS utm_source
FROM objects o LEFT JOIN latest USING (object_id)
GROUP BY ALL
