SELECT bill_payer_account_id AS payer_account_id, billing_period,
       CAST(date_trunc('month', line_item_usage_start_date) AS DATE) AS usage_month,
       count(*) AS line_item_count,
       CAST(sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS DOUBLE) AS cost
FROM line_items
WHERE line_item_usage_start_date < bill_billing_period_start_date
GROUP BY 1, 2, 3
