WITH per_resource AS (
  SELECT bill_payer_account_id AS payer_account_id, billing_period,
         line_item_resource_id AS resource_id,
         sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS cost
  FROM line_items
  WHERE line_item_resource_id IS NOT NULL
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payer_account_id, billing_period
                               ORDER BY cost DESC NULLS LAST, resource_id) AS rank
  FROM per_resource
)
SELECT payer_account_id, billing_period, CAST(rank AS INTEGER) AS rank, resource_id,
       CAST(cost AS DOUBLE) AS cost
FROM ranked
WHERE rank <= 10
