WITH entries AS (
    SELECT f.* EXCLUDE (props), position, entry.name AS name, entry.value AS value
    FROM deal_fragments f, unnest(props) WITH ORDINALITY AS listed(entry, position)
),
latest AS (
    SELECT * FROM entries
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, name ORDER BY row_seq DESC, position DESC) = 1
)
SELECT object_id, name AS property_name, value AS property_value, row_seq, fetched_at FROM latest
