WITH entries AS (
    SELECT f.* EXCLUDE (props), position, entry.name AS name, entry.value AS value
    FROM deal_fragments f, unnest(props) WITH ORDINALITY AS listed(entry, position)
),
latest AS (
    SELECT * FROM entries
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, name ORDER BY row_seq DESC, position DESC) = 1
),
candidates AS (
    SELECT object_id, name, regexp_replace(value, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code,
           list_position(['deal_stage_id', 'dealstage', 'funnel_stage'], name) AS priority
    FROM latest
),
chosen AS (
    SELECT * FROM candidates
    WHERE priority IS NOT NULL AND code <> ''
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY priority) = 1
)
SELECT o.object_id,
       coalesce(c.code, 'No Stage') AS stage_id,
       coalesce(c.name, 'No Source') AS stage_source,
       if(s.code IS NULL, 'Unknown Stage', s.label) AS stage_label,
       if(s.code IS NULL, 'Unknown', s.parent_code) AS funnel_id,
       if(s.code IS NULL, 'Unknown Pipeline', f.label) AS funnel_name,
       coalesce(s.order_nr, 0) AS display_order,
       coalesce(s.is_closed, false) AS is_closed,
       coalesce(s.probability, 0) AS probability,
       CASE WHEN regexp_matches(d.value, '[^\t-\r\x85\pZ]') THEN d.value
            WHEN s.code IS NULL THEN stage_id
            ELSE s.label END AS dealstage
FROM (SELECT DISTINCT object_id FROM deal_fragments) o
LEFT JOIN chosen c ON c.object_id = o.object_id
LEFT JOIN latest d ON d.object_id = o.object_id AND d.name = 'dealstage'
LEFT JOIN crm_lookups s ON s.kind = 'stage' AND s.code = coalesce(c.code, 'No Stage')
LEFT JOIN crm_lookups f ON f.kind = 'funnel' AND f.code = s.parent_code
