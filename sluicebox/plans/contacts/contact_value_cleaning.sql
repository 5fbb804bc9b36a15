SELECT row_seq,
       coalesce(regexp_extract(regexp_replace(
           regexp_replace(cpf, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '[.-]', '', 'g'), '^\d+$'), '')
           AS cpf_clean,
       coalesce(cpf <> '' AND cpf <> cpf_clean, false) AS cpf_changed,
       coalesce(regexp_replace(phones[1].phone, '\D', '', 'g'), '') AS phone_digits,
       coalesce(is_client IN ('True', 'true', '1'), false)::INT AS is_client
FROM contacts
