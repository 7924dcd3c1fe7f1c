SELECT bill_payer_account_id AS payer_account_id, billing_period,
       product_region AS region, line_item_product_code AS product_code,
       CAST(sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS DOUBLE) AS cost
FROM line_items
GROUP BY 1, 2, 3, 4
