WITH per_resource AS (
  SELECT bill_payer_account_id AS payer_account_id, line_item_resource_id AS resource_id,
         count(DISTINCT product_sku) AS sku_count,
         min(line_item_usage_start_date) AS first_seen, max(line_item_usage_start_date) AS last_seen
  FROM eligible GROUP BY 1, 2
), firsts AS (
  SELECT payer_account_id, resource_id, sku AS first_sku FROM (
    SELECT bill_payer_account_id AS payer_account_id, line_item_resource_id AS resource_id,
           product_sku AS sku,
           row_number() OVER (PARTITION BY bill_payer_account_id, line_item_resource_id
                              ORDER BY line_item_usage_start_date, product_sku DESC NULLS LAST) AS rn
    FROM eligible) WHERE rn = 1
)
SELECT p.payer_account_id, p.resource_id, f.first_sku, c.sku AS last_sku, p.sku_count,
       p.first_seen, p.last_seen
FROM per_resource p
JOIN firsts f ON p.payer_account_id = f.payer_account_id AND p.resource_id = f.resource_id
JOIN config c ON p.payer_account_id = c.payer_account_id AND p.resource_id = c.resource_id
WHERE p.sku_count > 1
