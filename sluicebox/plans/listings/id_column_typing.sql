WITH cells AS (
    SELECT tenant, column_name,
           cell NOT IN ('', 'null', 'NULL', 'None', 'NA', 'N/A', 'n/a', 'NaN', 'nan') AS is_filled,
           TRY_CAST(regexp_extract(cell, '^[\t-\r\x85\pZ]*(-?\d+)(\.0+)?[\t-\r\x85\pZ]*$', 1)
                    AS BIGINT) AS number
    FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        codigo, corretor_id, agencia_id, externo_id, matricula, dormitorios, area))
)
SELECT tenant, column_name, count(*) FILTER (is_filled) AS filled, count(number) AS whole,
       filled > 0 AND whole >= filled * if(ends_with(column_name, '_id'), 0.8, 1) AS converted,
       if(converted, filled - whole, 0) AS nulled,
       if(converted, min(number), NULL) AS min_value,
       if(converted, max(number), NULL) AS max_value
FROM cells
GROUP BY tenant, column_name
