WITH newest AS (
  SELECT bill_payer_account_id, bill_billing_period_start_date, max(delivery_id) AS delivery_id
  FROM cur_parquet GROUP BY 1, 2
)
SELECT c.identity_line_item_id, c.bill_payer_account_id, c.bill_billing_period_start_date,
       c.delivery_id, c.line_item_unblended_cost, c.source_key
FROM cur_parquet c
JOIN newest n ON c.bill_payer_account_id = n.bill_payer_account_id
             AND c.bill_billing_period_start_date = n.bill_billing_period_start_date
             AND c.delivery_id = n.delivery_id
