SELECT tenant, column_name,
       count(cell) AS filled,
       100 * count(cell) / count(*) AS fill_percent,
       CASE WHEN fill_percent >= 90 THEN 'good' WHEN fill_percent >= 70 THEN 'warn' ELSE 'poor' END
           AS band,
       (row_number() OVER (PARTITION BY tenant ORDER BY count(cell) DESC, column_name))::INT AS place,
       count(DISTINCT cell) AS distinct_values,
       count(*) - count(DISTINCT cell) AS duplicates,
       count(*) FILTER (regexp_matches(cell, '[^\t-\r\x85\pZ]')) = 0 AS is_empty
FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_seq, tenant))))
GROUP BY tenant, column_name
