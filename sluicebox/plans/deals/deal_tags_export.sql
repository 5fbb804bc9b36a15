WITH first_contacts AS (
    SELECT tenant, contact_id, [tag FOR tag IN tags IF tag IS NOT NULL] AS tags
    FROM contacts
    QUALIFY row_number() OVER (PARTITION BY tenant, contact_id ORDER BY row_seq) = 1
)
SELECT row_seq, deal_id, d.contact_id,
       o.label AS origin_name, g.label AS group_name, r.label AS lost_reason,
       tags[1] AS tag_1, tags[2] AS tag_2, tags[3] AS tag_3, coalesce(len(tags), 0)::INT AS tag_count
FROM deals d
LEFT JOIN first_contacts c ON c.tenant = d.tenant AND c.contact_id = d.contact_id
LEFT JOIN crm_lookups o ON o.kind = 'origin' AND o.code = origin_id
LEFT JOIN crm_lookups g ON g.kind = 'origin_group' AND g.code = o.parent_code
LEFT JOIN crm_lookups r ON r.kind = 'lost_reason' AND r.code = lost_reason_id
