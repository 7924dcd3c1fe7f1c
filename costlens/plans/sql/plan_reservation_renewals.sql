WITH covered AS (
  SELECT *, pricing_term IS NOT DISTINCT FROM 'OnDemand' AS on_demand,
         CASE WHEN line_item_line_item_type = 'DiscountedUsage' AND reservation_end_time >= TIMESTAMP '2024-05-01'
               AND reservation_end_time < TIMESTAMP '2025-05-01' THEN reservation_end_time END AS lapses
  FROM line_items
  WHERE line_item_resource_id IS NOT NULL AND line_item_usage_amount IS NOT NULL
    AND line_item_usage_start_date >= TIMESTAMP '2024-04-21' AND line_item_usage_start_date < TIMESTAMP '2024-05-01'
    AND ((product_service_code = 'AmazonEC2' AND regexp_matches(product_usage_type, '\bBoxUsage\b|HeavyUsage|DedicatedUsage'))
      OR (product_service_code = 'AmazonRDS' AND regexp_matches(product_usage_type, 'Multi-AZUsage|InstanceUsage'))
      OR (product_service_code = 'AmazonElastiCache' AND regexp_matches(product_usage_type, 'NodeUsage'))
      OR (product_service_code = 'AmazonRedshift' AND regexp_matches(product_usage_type, '\bNode\b'))
      OR (product_service_code = 'AmazonDynamoDB' AND regexp_matches(product_usage_type, '\bWriteCapacityUnit-Hrs|\bReadCapacityUnit-Hrs'))
      OR (product_service_code = 'AmazonES' AND regexp_matches(product_usage_type, 'ESInstance')))
), usable AS (
  SELECT * FROM covered WHERE on_demand OR lapses IS NOT NULL
), placed AS (
  SELECT bill_payer_account_id AS payer, line_item_resource_id AS resource,
         (product_region, product_sku, product_usage_type, product_operation, coalesce(product_tenancy, 'Shared'), product_service_code) AS place
  FROM usable
  QUALIFY row_number() OVER (
    PARTITION BY bill_payer_account_id, line_item_resource_id
    ORDER BY line_item_usage_start_date DESC, product_sku DESC NULLS LAST, product_usage_type DESC NULLS LAST,
             product_operation DESC NULLS LAST, product_tenancy DESC NULLS LAST,
             line_item_availability_zone DESC NULLS LAST, product_region DESC NULLS LAST, product_service_code DESC NULLS LAST) = 1
), hours AS (
  SELECT payer, place, date_trunc('hour', line_item_usage_start_date) AS hour, min(lapses) AS lapses,
         count(DISTINCT resource) AS level_then, count(DISTINCT resource) FILTER (on_demand) AS level_now
  FROM usable JOIN placed ON payer = bill_payer_account_id AND resource = line_item_resource_id
  GROUP BY 1, 2, 3
), groups AS (
  SELECT payer, place, CAST(min(lapses) AS DATE) AS first_end FROM hours GROUP BY 1, 2 HAVING first_end IS NOT NULL
), sized AS (
  SELECT g.*, o.*,
    coalesce((SELECT max(k.level_now) FROM hours k WHERE k.payer = g.payer AND k.place IS NOT DISTINCT FROM g.place AND k.level_now > 0
       AND (SELECT count(*) FROM hours h WHERE h.payer = k.payer AND h.place IS NOT DISTINCT FROM k.place AND h.level_now >= k.level_now)
           >= o.breakevenpercentage * 240 - 1e-9), 0) AS quantity_now,
    coalesce((SELECT max(k.level_then) FROM hours k WHERE k.payer = g.payer AND k.place IS NOT DISTINCT FROM g.place
       AND (SELECT count(*) FROM hours h WHERE h.payer = k.payer AND h.place IS NOT DISTINCT FROM k.place AND h.level_then >= k.level_then)
           >= o.breakevenpercentage * 240 - 1e-9), 0) AS quantity_then
  FROM groups g LEFT JOIN instance_offers o ON o.sku = g.place[2]
)
SELECT payer AS payer_account_id, place[1] AS location, place[2] AS sku, place[3] AS usage_type, place[4] AS operation,
       place[5] AS tenancy, place[6] AS service_code, first_end, offertermcode, leaseterm, purchaseoption, offeringclass,
       percentsavings, quantity_now, quantity_then, greatest(quantity_then - quantity_now, 0) AS renewals
FROM sized
