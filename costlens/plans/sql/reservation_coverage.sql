WITH agg AS (
  SELECT bill_payer_account_id AS payer_account_id, billing_period,
         product_service_code AS service_code, product_region AS region,
         coalesce(sum(CASE WHEN pricing_term = 'Reserved' THEN CAST(line_item_usage_amount AS DECIMAL(38,10)) END), 0) AS covered,
         coalesce(sum(CASE WHEN pricing_term = 'OnDemand' THEN CAST(line_item_usage_amount AS DECIMAL(38,10)) END), 0) AS on_demand
  FROM line_items
  WHERE (product_service_code = 'AmazonEC2' AND regexp_matches(product_usage_type, '\bBoxUsage\b|HeavyUsage|DedicatedUsage'))
     OR (product_service_code = 'AmazonRDS' AND regexp_matches(product_usage_type, 'Multi-AZUsage|InstanceUsage'))
     OR (product_service_code = 'AmazonElastiCache' AND regexp_matches(product_usage_type, 'NodeUsage'))
     OR (product_service_code = 'AmazonRedshift' AND regexp_matches(product_usage_type, '\bNode\b'))
     OR (product_service_code = 'AmazonDynamoDB' AND regexp_matches(product_usage_type, '\bWriteCapacityUnit-Hrs|\bReadCapacityUnit-Hrs'))
     OR (product_service_code = 'AmazonES' AND regexp_matches(product_usage_type, 'ESInstance'))
  GROUP BY 1, 2, 3, 4
)
SELECT payer_account_id, billing_period, service_code, region,
       CAST(covered AS DOUBLE) AS covered, CAST(on_demand AS DOUBLE) AS on_demand,
       CASE WHEN covered + on_demand <> 0
            THEN CAST(covered AS DOUBLE) / CAST(covered + on_demand AS DOUBLE) END AS coverage
FROM agg
