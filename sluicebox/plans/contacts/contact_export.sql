WITH kept AS (
    SELECT *,
           coalesce([e FOR e IN emails IF e <> ''], []) AS addresses,
           coalesce([p.phone FOR p IN phones IF p.phone <> ''], []) AS numbers
    FROM contacts
    WHERE contact_id <> 0
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY row_seq) = 1
)
SELECT contact_id, tenant,
       coalesce(replace(trim(regexp_replace(full_name, '[\t-\r\x85\pZ]+', ' ', 'g'), ' '), '•', ''), '')
           AS contact_name,
       coalesce(replace(trim(regexp_replace(notes, '[\t-\r\x85\pZ]+', ' ', 'g'), ' '), '•', ''), '')
           AS contact_notes,
       coalesce(emails[1], '') AS primary_email,
       coalesce(phones[1].phone, '') AS primary_phone,
       coalesce(phones[1].kind, '') AS primary_phone_type,
       coalesce(array_to_string(addresses, '; '), '') AS all_emails,
       coalesce(array_to_string(numbers, '; '), '') AS all_phones,
       len(addresses)::INT AS emails_count,
       len(numbers)::INT AS phones_count,
       coalesce(len([p FOR p IN phones IF p.has_chat]), 0)::INT AS chat_phones_count
FROM kept
