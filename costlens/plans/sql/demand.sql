-- Shared demand CTEs in DuckDB SQL, appended after line_items: eligible
-- usage, each resource's latest configuration, usage per resource hour and
-- hourly demand per purchase group (regional and zonal), and the duration
-- curves the sizing reads. Window: [2024-01-01, 2024-05-01).
reservable_items AS (
  SELECT * FROM line_items
  WHERE pricing_term = 'OnDemand' AND (
        (product_service_code = 'AmazonEC2' AND regexp_matches(product_usage_type, '\bBoxUsage\b|HeavyUsage|DedicatedUsage'))
     OR (product_service_code = 'AmazonRDS' AND regexp_matches(product_usage_type, 'Multi-AZUsage|InstanceUsage'))
     OR (product_service_code = 'AmazonElastiCache' AND regexp_matches(product_usage_type, 'NodeUsage'))
     OR (product_service_code = 'AmazonRedshift' AND regexp_matches(product_usage_type, '\bNode\b'))
     OR (product_service_code = 'AmazonDynamoDB' AND regexp_matches(product_usage_type, '\bWriteCapacityUnit-Hrs|\bReadCapacityUnit-Hrs'))
     OR (product_service_code = 'AmazonES' AND regexp_matches(product_usage_type, 'ESInstance')))
),
eligible AS (
  SELECT * FROM reservable_items
  WHERE line_item_resource_id IS NOT NULL
    AND line_item_usage_start_date >= TIMESTAMP '2024-01-01'
    AND line_item_usage_start_date < TIMESTAMP '2024-05-01'
),
config AS (
  SELECT payer_account_id, resource_id, latest_start, sku, usage_type, operation,
         coalesce(tenancy, 'Shared') AS tenancy, availability_zone, region, service_code
  FROM (
    SELECT bill_payer_account_id AS payer_account_id, line_item_resource_id AS resource_id,
           line_item_usage_start_date AS latest_start, product_sku AS sku,
           product_usage_type AS usage_type, product_operation AS operation,
           product_tenancy AS tenancy, line_item_availability_zone AS availability_zone,
           product_region AS region, product_service_code AS service_code,
           row_number() OVER (
             PARTITION BY bill_payer_account_id, line_item_resource_id
             ORDER BY line_item_usage_start_date DESC NULLS LAST, product_sku DESC NULLS LAST,
                      product_usage_type DESC NULLS LAST, product_operation DESC NULLS LAST,
                      product_tenancy DESC NULLS LAST, line_item_availability_zone DESC NULLS LAST,
                      product_region DESC NULLS LAST, product_service_code DESC NULLS LAST) AS rn
    FROM eligible
  ) WHERE rn = 1
),
hourly AS (
  SELECT bill_payer_account_id AS payer_account_id, line_item_resource_id AS resource_id,
         date_trunc('hour', line_item_usage_start_date) AS hour,
         sum(CAST(line_item_usage_amount AS DECIMAL(38,10))) AS usage
  FROM eligible
  WHERE line_item_usage_amount IS NOT NULL
  GROUP BY 1, 2, 3
),
fleet AS (
  SELECT c.payer_account_id, c.region AS location, c.sku, c.usage_type, c.operation,
         c.tenancy, c.service_code, h.hour, count(*) AS instances,
         sum(CASE WHEN c.service_code = 'AmazonDynamoDB' OR h.usage <= 1 THEN h.usage ELSE 1 END) AS usage
  FROM hourly h JOIN config c ON h.payer_account_id = c.payer_account_id AND h.resource_id = c.resource_id
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
),
fleet_zonal AS (
  SELECT c.payer_account_id, coalesce(c.availability_zone, c.region) AS location, c.sku,
         c.usage_type, c.operation, c.tenancy, c.service_code, h.hour, count(*) AS instances,
         sum(CASE WHEN c.service_code = 'AmazonDynamoDB' OR h.usage <= 1 THEN h.usage ELSE 1 END) AS usage
  FROM hourly h JOIN config c ON h.payer_account_id = c.payer_account_id AND h.resource_id = c.resource_id
  GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
),
ids AS (
  SELECT payer_account_id, region AS location, sku, usage_type, operation, tenancy, service_code,
         list_sort(list(DISTINCT resource_id)) AS resource_ids
  FROM config GROUP BY 1, 2, 3, 4, 5, 6, 7
),
ids_zonal AS (
  SELECT payer_account_id, coalesce(availability_zone, region) AS location, sku, usage_type,
         operation, tenancy, service_code, list_sort(list(DISTINCT resource_id)) AS resource_ids
  FROM config GROUP BY 1, 2, 3, 4, 5, 6, 7
),
curve_instances AS (
  SELECT *, sum(hours) OVER (
           PARTITION BY payer_account_id, location, sku, usage_type, operation, tenancy, service_code
           ORDER BY level DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hours_at_least
  FROM (SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
               instances AS level, count(*) AS hours
        FROM fleet WHERE instances > 0 GROUP BY 1, 2, 3, 4, 5, 6, 7, 8)
),
curve_usage AS (
  SELECT *, sum(hours) OVER (
           PARTITION BY payer_account_id, location, sku, usage_type, operation, tenancy, service_code
           ORDER BY level DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hours_at_least
  FROM (SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
               CAST(floor(usage) AS BIGINT) AS level, count(*) AS hours
        FROM fleet WHERE floor(usage) > 0 GROUP BY 1, 2, 3, 4, 5, 6, 7, 8)
),
curve_instances_zonal AS (
  SELECT *, sum(hours) OVER (
           PARTITION BY payer_account_id, location, sku, usage_type, operation, tenancy, service_code
           ORDER BY level DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hours_at_least
  FROM (SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
               instances AS level, count(*) AS hours
        FROM fleet_zonal WHERE instances > 0 GROUP BY 1, 2, 3, 4, 5, 6, 7, 8)
),
curve_usage_zonal AS (
  SELECT *, sum(hours) OVER (
           PARTITION BY payer_account_id, location, sku, usage_type, operation, tenancy, service_code
           ORDER BY level DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hours_at_least
  FROM (SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
               CAST(floor(usage) AS BIGINT) AS level, count(*) AS hours
        FROM fleet_zonal WHERE floor(usage) > 0 GROUP BY 1, 2, 3, 4, 5, 6, 7, 8)
),
capacity_rows AS (
  SELECT * FROM reservable_items
  WHERE product_service_code = 'AmazonDynamoDB'
    AND line_item_usage_start_date >= TIMESTAMP '2024-01-01'
    AND line_item_usage_start_date < TIMESTAMP '2024-05-01'
),
capacity_units AS (
  SELECT line_item_usage_account_id AS usage_account_id, product_region AS region,
         product_usage_type AS usage_type, date_trunc('hour', line_item_usage_start_date) AS hour,
         sum(CAST(line_item_usage_amount AS DECIMAL(38,10))) AS units
  FROM capacity_rows GROUP BY 1, 2, 3, 4
)
