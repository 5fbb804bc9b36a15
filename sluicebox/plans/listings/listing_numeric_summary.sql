WITH cells AS (
    SELECT tenant, column_name,
           TRY_CAST(regexp_extract(
               cell, '^[\t-\r\x85\pZ]*(-?\d+(\.\d+)?([eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1) AS DOUBLE) AS parsed,
           CASE WHEN isfinite(parsed) THEN parsed END AS number
    FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (valor_locacao, area, dormitorios))
)
SELECT tenant, column_name, count(number) AS numbers, 100 * count(number) / count(*) AS share,
       avg(number) AS mean_value, median(number) AS median_value,
       min(number) AS min_value, max(number) AS max_value, sum(number) AS total
FROM cells
GROUP BY tenant, column_name
