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
),
staged AS (
    SELECT o.tenant, c.code, nullif(s.label, '') AS label, coalesce(d.code, '') = '' AS was_blank
    FROM (SELECT object_id, arg_max(tenant, row_seq) AS tenant FROM deal_fragments GROUP BY ALL) o
    LEFT JOIN chosen c ON c.object_id = o.object_id
    LEFT JOIN candidates d ON d.object_id = o.object_id AND d.name = 'dealstage'
    LEFT JOIN crm_lookups s ON s.kind = 'stage' AND s.code = c.code
),
ranked AS (
    SELECT tenant, list(label ORDER BY uses DESC, label)[:5] AS labels
    FROM (SELECT tenant, label, count(*) AS uses FROM staged WHERE label IS NOT NULL GROUP BY ALL)
    GROUP BY tenant
)
SELECT tenant, count(*) AS deals, count(code) AS with_stage, count(label) AS with_label,
       count(DISTINCT code) AS distinct_stages,
       count(label) FILTER (was_blank) AS filled_from_empty,
       count(code) < 0.8 * count(*) AS alert,
       coalesce(any_value(labels), []) AS top_stages
FROM staged LEFT JOIN ranked USING (tenant)
GROUP BY tenant
