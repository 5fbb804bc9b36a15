SELECT tenant, full_name, count(*) AS occurrences, count(DISTINCT contact_id) AS distinct_contacts,
       row_number() OVER (PARTITION BY tenant ORDER BY count(*) DESC, full_name) AS place
FROM contacts
WHERE full_name IS NOT NULL
GROUP BY tenant, full_name
HAVING count(*) > 1
