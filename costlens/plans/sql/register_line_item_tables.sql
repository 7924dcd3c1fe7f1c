SELECT bill_payer_account_id, billing_period, line_item_usage_account_id, product_region,
       count(*) AS rows
FROM line_items
GROUP BY 1, 2, 3, 4
