WITH kept AS (
    SELECT *, coalesce(len(products), 0) AS listed FROM deals
    WHERE deal_id <> 0
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY row_seq) = 1
),
blocks AS (
    SELECT *, products[n] AS p
    FROM (SELECT *, unnest(generate_series(least(listed, 1), listed)) AS n FROM kept)
)
SELECT deal_id, n::INT AS product_no,
       coalesce(replace(trim(regexp_replace(title, '[\t-\r\x85\pZ]+', ' ', 'g'), ' '), '•', ''), '')
           AS deal_name,
       p.product_id AS product_id,
       CASE WHEN n > 0 THEN
           coalesce(replace(trim(regexp_replace(p.name, '[\t-\r\x85\pZ]+', ' ', 'g'), ' '), '•', ''), '')
       END AS product_name,
       p.quantity AS product_quantity,
       p.item_price AS product_price,
       (SELECT 2 + 4 * max(listed) FROM kept)::INT AS table_columns
FROM blocks
