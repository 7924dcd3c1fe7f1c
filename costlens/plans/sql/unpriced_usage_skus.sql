WITH unpriced AS (
  SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code, count(*) AS hours, max(instances) AS peak_instances
  FROM fleet
  WHERE service_code <> 'AmazonDynamoDB'
    AND (sku IS NULL OR sku NOT IN (SELECT sku FROM instance_offers WHERE sku IS NOT NULL))
  GROUP BY ALL
), cost AS (
  SELECT c.payer_account_id, c.region AS location, c.sku, c.usage_type, c.operation, c.tenancy,
         c.service_code, sum(CAST(e.line_item_unblended_cost AS DECIMAL(38,10))) AS cost
  FROM eligible e JOIN config c
    ON e.bill_payer_account_id = c.payer_account_id AND e.line_item_resource_id = c.resource_id
  GROUP BY ALL
)
SELECT u.payer_account_id, u.location, u.sku, u.usage_type, u.operation, u.tenancy, u.service_code, u.hours, u.peak_instances, CAST(c.cost AS DOUBLE) AS cost
FROM unpriced u LEFT JOIN cost c ON u.payer_account_id IS NOT DISTINCT FROM c.payer_account_id AND u.location IS NOT DISTINCT FROM c.location AND u.sku IS NOT DISTINCT FROM c.sku AND u.usage_type IS NOT DISTINCT FROM c.usage_type AND u.operation IS NOT DISTINCT FROM c.operation AND u.tenancy IS NOT DISTINCT FROM c.tenancy AND u.service_code IS NOT DISTINCT FROM c.service_code
