WITH counts AS (
    SELECT tenant, column_name, column_value, count(*) AS listings,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY tenant, column_name) AS share
    FROM listings
    UNPIVOT INCLUDE NULLS (column_value FOR column_name IN (categoria, situacao, cidade, uf))
    GROUP BY tenant, column_name, column_value
)
SELECT tenant, column_name,
       (row_number() OVER (PARTITION BY tenant, column_name ORDER BY listings DESC, column_value))::INT
           AS place,
       column_value, listings, share
FROM counts
WHERE column_value IS NOT NULL
QUALIFY place <= 10
