SELECT row_seq, deal_id, tenant, title, amount,
       CASE status WHEN 'open' THEN 'aberto' WHEN 'won' THEN 'ganho' WHEN 'lost' THEN 'perdido'
                   WHEN 'deleted' THEN 'excluido' ELSE status END AS status,
       f.label AS funnel_name, f.order_nr AS funnel_order,
       coalesce(s.label, stage_id) AS stage_name, s.order_nr AS stage_order,
       sold[1].name AS product_name_1, sold[1].quantity AS product_quantity_1,
       sold[1].item_price AS product_price_1,
       sold[2].name AS product_name_2, sold[2].quantity AS product_quantity_2,
       sold[2].item_price AS product_price_2,
       sold[3].name AS product_name_3, sold[3].quantity AS product_quantity_3,
       sold[3].item_price AS product_price_3,
       sold[4].name AS product_name_4, sold[4].quantity AS product_quantity_4,
       sold[4].item_price AS product_price_4,
       sold[5].name AS product_name_5, sold[5].quantity AS product_quantity_5,
       sold[5].item_price AS product_price_5
FROM (SELECT *, CASE WHEN products_count > 0 THEN products END AS sold FROM deals)
LEFT JOIN crm_lookups f ON f.kind = 'funnel' AND f.code = funnel_id
LEFT JOIN crm_lookups s ON s.kind = 'stage' AND s.code = stage_id
