WITH skus AS (
  SELECT sku, max(region) AS region, max(ondemandhourlycost) AS price,
         (max(service), max(instancetype), max(operatingsystem), max(platform), max(tenancy), max(operation)) AS configuration
  FROM instance_offers GROUP BY 1
), used AS (
  SELECT bill_payer_account_id AS payer_account_id, product_sku AS sku, sum(line_item_usage_amount) AS usage_hours
  FROM reservable_items GROUP BY 1, 2 HAVING usage_hours IS NOT NULL
)
SELECT u.payer_account_id, u.sku, s.region, t.region AS target_region, u.usage_hours, s.price,
       min(t.price) AS target_price, u.usage_hours * (s.price - min(t.price)) AS savings
FROM used u JOIN skus s ON u.sku = s.sku
JOIN skus t ON s.configuration IS NOT DISTINCT FROM t.configuration AND t.region <> s.region
WHERE t.price > 0 AND t.price < s.price AND t.region NOT LIKE 'us-gov%'
GROUP BY 1, 2, 3, 4, 5, 6
