WITH routes AS (
  SELECT bill_payer_account_id AS payer_account_id, product_from_location AS from_location,
         product_to_location AS to_location,
         sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS cost
  FROM line_items
  WHERE product_product_family = 'Data Transfer'
    AND line_item_usage_start_date >= TIMESTAMP '2024-01-01'
    AND line_item_usage_start_date < TIMESTAMP '2024-05-01'
    AND product_from_location IS NOT NULL AND product_to_location IS NOT NULL
    AND product_from_location <> product_to_location
    AND product_from_location <> 'External' AND product_to_location <> 'External'
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payer_account_id
                               ORDER BY cost DESC NULLS LAST, from_location, to_location) AS rank
  FROM routes
)
SELECT payer_account_id, CAST(rank AS INTEGER) AS rank, from_location, to_location,
       CAST(cost AS DOUBLE) AS cost
FROM ranked
WHERE rank <= 5
