SELECT coalesce(regexp_replace(
           translate(COLUMNS(*), ';"' || chr(13) || chr(10), ',''  '),
           '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
FROM (SELECT task_id, tenant, task_name, assignee, notes FROM task_rows)
