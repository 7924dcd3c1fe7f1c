SELECT bill_payer_account_id AS payer_account_id, billing_period,
       line_item_usage_account_id AS usage_account_id, line_item_product_code AS product_code,
       CAST(sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS DOUBLE) AS cost,
       count(*) AS line_item_count
FROM line_items
GROUP BY 1, 2, 3, 4
