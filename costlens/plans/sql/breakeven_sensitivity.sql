WITH groups AS (
  SELECT DISTINCT payer_account_id, location, sku, usage_type, operation, tenancy, service_code FROM fleet
), levels AS (
  SELECT CAST(i AS DOUBLE) / 20 AS breakeven FROM range(1, 21) t(i)
), grid AS (
  SELECT g.*, l.breakeven FROM groups g, levels l
)
SELECT p.payer_account_id, p.location, p.sku, p.usage_type, p.operation, p.tenancy, p.service_code, p.breakeven,
  coalesce((SELECT max(c.level) FROM curve_instances c
            WHERE c.payer_account_id IS NOT DISTINCT FROM p.payer_account_id AND c.location IS NOT DISTINCT FROM p.location AND c.sku IS NOT DISTINCT FROM p.sku AND c.usage_type IS NOT DISTINCT FROM p.usage_type AND c.operation IS NOT DISTINCT FROM p.operation AND c.tenancy IS NOT DISTINCT FROM p.tenancy AND c.service_code IS NOT DISTINCT FROM p.service_code AND c.hours_at_least >= p.breakeven * 2904 - 1e-9), 0) AS quantity,
  coalesce((SELECT max(c.level) FROM curve_usage c
            WHERE c.payer_account_id IS NOT DISTINCT FROM p.payer_account_id AND c.location IS NOT DISTINCT FROM p.location AND c.sku IS NOT DISTINCT FROM p.sku AND c.usage_type IS NOT DISTINCT FROM p.usage_type AND c.operation IS NOT DISTINCT FROM p.operation AND c.tenancy IS NOT DISTINCT FROM p.tenancy AND c.service_code IS NOT DISTINCT FROM p.service_code AND c.hours_at_least >= p.breakeven * 2904 - 1e-9), 0) AS quantity_usage
FROM grid p
