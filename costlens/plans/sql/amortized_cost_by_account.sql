WITH amounts AS (
  SELECT *,
         coalesce(CAST(line_item_unblended_cost AS DECIMAL(28,10)), 0) AS unblended,
         coalesce(CAST(reservation_effective_cost AS DECIMAL(28,10)), 0) AS effective,
         coalesce(CAST(reservation_unused_amortized_upfront_fee_for_billing_period AS DECIMAL(28,10)), 0)
           + coalesce(CAST(reservation_unused_recurring_fee AS DECIMAL(28,10)), 0) AS unused
  FROM line_items
)
SELECT bill_payer_account_id AS payer_account_id, billing_period,
       line_item_usage_account_id AS usage_account_id, line_item_product_code AS product_code,
       CAST(sum(unblended) AS DOUBLE) AS unblended_cost,
       CAST(sum(CASE WHEN line_item_line_item_type = 'DiscountedUsage' THEN effective
                     WHEN line_item_line_item_type = 'RIFee' THEN unused
                     WHEN line_item_line_item_type = 'Fee' AND pricing_term = 'Reserved' THEN 0
                     ELSE unblended END) AS DOUBLE) AS amortized_cost,
       CAST(sum(CASE WHEN line_item_line_item_type = 'RIFee' THEN unused ELSE 0 END) AS DOUBLE) AS unused_cost
FROM amounts GROUP BY 1, 2, 3, 4
