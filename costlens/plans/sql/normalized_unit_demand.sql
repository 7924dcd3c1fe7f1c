SELECT bill_payer_account_id AS payer_account_id, product_region AS region,
       split_part(product_instance_type, '.', 1) AS family, product_operation AS operation,
       date_trunc('hour', line_item_usage_start_date) AS hour,
       CAST(sum(CAST(line_item_normalized_usage_amount AS DECIMAL(38,10))) AS DOUBLE) AS normalized_units
FROM reservable_items
WHERE product_service_code = 'AmazonEC2' AND contains(product_usage_type, 'BoxUsage')
  AND line_item_normalized_usage_amount IS NOT NULL
  AND line_item_usage_start_date >= TIMESTAMP '2024-01-01'
  AND line_item_usage_start_date < TIMESTAMP '2024-05-01'
GROUP BY 1, 2, 3, 4, 5
