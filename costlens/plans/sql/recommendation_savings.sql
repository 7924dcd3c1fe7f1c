WITH present AS (
  SELECT DISTINCT payer_account_id, location, sku, usage_type, operation, tenancy, service_code FROM fleet
), priced AS (
  SELECT g.*, o.offertermcode, o.ondemandhourlycost, o.breakevenpercentage
  FROM present g JOIN instance_offers o ON g.sku = o.sku
), sized AS (
  SELECT p.*,
    coalesce((SELECT max(c.level) FROM curve_instances c
              WHERE c.payer_account_id IS NOT DISTINCT FROM p.payer_account_id AND c.location IS NOT DISTINCT FROM p.location AND c.sku IS NOT DISTINCT FROM p.sku AND c.usage_type IS NOT DISTINCT FROM p.usage_type AND c.operation IS NOT DISTINCT FROM p.operation AND c.tenancy IS NOT DISTINCT FROM p.tenancy AND c.service_code IS NOT DISTINCT FROM p.service_code AND p.breakevenpercentage IS NOT NULL
                AND c.hours_at_least >= p.breakevenpercentage * 2904 - 1e-9), 0) AS quantity
  FROM priced p
), covered AS (
  SELECT s.payer_account_id, s.location, s.sku, s.usage_type, s.operation, s.tenancy, s.service_code, s.offertermcode, s.ondemandhourlycost, s.breakevenpercentage,
         s.quantity, sum(least(f.instances, s.quantity)) AS covered_hours
  FROM sized s JOIN fleet f ON s.payer_account_id IS NOT DISTINCT FROM f.payer_account_id AND s.location IS NOT DISTINCT FROM f.location AND s.sku IS NOT DISTINCT FROM f.sku AND s.usage_type IS NOT DISTINCT FROM f.usage_type AND s.operation IS NOT DISTINCT FROM f.operation AND s.tenancy IS NOT DISTINCT FROM f.tenancy AND s.service_code IS NOT DISTINCT FROM f.service_code
  WHERE s.quantity > 0
  GROUP BY ALL
)
SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code, offertermcode, quantity, CAST(covered_hours AS BIGINT) AS covered_hours,
       ondemandhourlycost * covered_hours - quantity * breakevenpercentage * ondemandhourlycost * 2904 AS savings
FROM covered
