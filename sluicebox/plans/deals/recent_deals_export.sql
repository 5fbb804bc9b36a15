SELECT row_seq, deal_id, tenant, add_time,
       coalesce(u.label, owner_id) AS owner_name,
       coalesce(s.label, stage_id) AS stage_name,
       coalesce(s.parent_code, '') AS funnel_code,
       coalesce(f.label, '') AS funnel_name
FROM deals
LEFT JOIN crm_lookups u ON u.kind = 'user' AND u.code = owner_id AND u.active
LEFT JOIN crm_lookups s ON s.kind = 'stage' AND s.code = stage_id
LEFT JOIN crm_lookups f ON f.kind = 'funnel' AND f.code = s.parent_code
WHERE add_time > TIMESTAMPTZ '2024-10-01 00:00:00-03:00'
