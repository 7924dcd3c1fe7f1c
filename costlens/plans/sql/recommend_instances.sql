WITH present AS (
  SELECT DISTINCT payer_account_id, location, sku, usage_type, operation, tenancy, service_code FROM fleet
), priced AS (
  SELECT i.*, o.offertermcode, o.leaseterm, o.purchaseoption, o.offeringclass, o.platform, o.operatingsystem, o.instancetype, o.ondemandhourlycost, o.upfrontfee, o.adjustedpriceperunit, o.reservedinstancecost, o.ondemandcostforterm, o.costsavings, o.percentsavings, o.breakevenpercentage
  FROM ids i
  JOIN present g ON i.payer_account_id IS NOT DISTINCT FROM g.payer_account_id AND i.location IS NOT DISTINCT FROM g.location AND i.sku IS NOT DISTINCT FROM g.sku AND i.usage_type IS NOT DISTINCT FROM g.usage_type AND i.operation IS NOT DISTINCT FROM g.operation AND i.tenancy IS NOT DISTINCT FROM g.tenancy AND i.service_code IS NOT DISTINCT FROM g.service_code
  LEFT JOIN instance_offers o ON i.sku = o.sku
)
SELECT p.payer_account_id, p.location, p.sku, p.usage_type, p.operation, p.tenancy, p.service_code, 'Regional' AS scope, p.offertermcode, p.leaseterm, p.purchaseoption, p.offeringclass, p.platform, p.operatingsystem, p.instancetype, p.ondemandhourlycost, p.upfrontfee, p.adjustedpriceperunit, p.reservedinstancecost, p.ondemandcostforterm, p.costsavings, p.percentsavings, p.breakevenpercentage,
  coalesce((SELECT max(c.level) FROM curve_instances c
            WHERE c.payer_account_id IS NOT DISTINCT FROM p.payer_account_id AND c.location IS NOT DISTINCT FROM p.location AND c.sku IS NOT DISTINCT FROM p.sku AND c.usage_type IS NOT DISTINCT FROM p.usage_type AND c.operation IS NOT DISTINCT FROM p.operation AND c.tenancy IS NOT DISTINCT FROM p.tenancy AND c.service_code IS NOT DISTINCT FROM p.service_code AND p.breakevenpercentage IS NOT NULL
              AND c.hours_at_least >= p.breakevenpercentage * 2904 - 1e-9), 0) AS qty_by_instances,
  coalesce((SELECT max(c.level) FROM curve_usage c
            WHERE c.payer_account_id IS NOT DISTINCT FROM p.payer_account_id AND c.location IS NOT DISTINCT FROM p.location AND c.sku IS NOT DISTINCT FROM p.sku AND c.usage_type IS NOT DISTINCT FROM p.usage_type AND c.operation IS NOT DISTINCT FROM p.operation AND c.tenancy IS NOT DISTINCT FROM p.tenancy AND c.service_code IS NOT DISTINCT FROM p.service_code AND p.breakevenpercentage IS NOT NULL
              AND c.hours_at_least >= p.breakevenpercentage * 2904 - 1e-9), 0) AS qty_by_usage,
  p.resource_ids
FROM priced p
