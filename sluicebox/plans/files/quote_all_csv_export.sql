SELECT row_seq, contact_id, nullif(tenant, '') AS tenant, nullif(full_name, '') AS full_name,
       nullif(cpf, '') AS cpf, nullif(notes, '') AS notes
FROM contacts
