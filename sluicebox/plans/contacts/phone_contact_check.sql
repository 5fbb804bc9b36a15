WITH seen AS (
    SELECT tenant, regexp_replace(phone, '\D', '', 'g') AS phone_digits,
           count(DISTINCT event_id) AS events
    FROM webhook_events
    GROUP BY ALL
),
held AS (
    SELECT tenant, regexp_replace(entry.phone, '\D', '', 'g') AS phone_digits,
           row_seq, contact_id, full_name
    FROM contacts, unnest(phones) AS listed(entry)
    WHERE contact_id IS NOT NULL
)
SELECT tenant, phone_digits, events,
       count(contact_id) > 0 AS contact_exists,
       count(DISTINCT contact_id) AS matching_contacts,
       first(contact_id ORDER BY row_seq) AS contact_id,
       first(full_name ORDER BY row_seq) AS full_name
FROM seen LEFT JOIN held USING (tenant, phone_digits)
WHERE phone_digits <> ''
GROUP BY tenant, phone_digits, events
