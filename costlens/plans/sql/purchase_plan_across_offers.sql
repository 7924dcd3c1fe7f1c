WITH segments AS (
  SELECT *, level - coalesce(lag(level) OVER (
           PARTITION BY payer_account_id, location, sku, usage_type, operation, tenancy, service_code
           ORDER BY level), 0) AS units
  FROM curve_instances
), options AS (
  SELECT s.*, o.offertermcode, o.key,
         o.breakevenpercentage * o.ondemandhourlycost * 2904 AS unit_cost,
         o.ondemandhourlycost * s.hours_at_least AS on_demand_unit_cost
  FROM segments s
  LEFT JOIN (SELECT * FROM instance_offers WHERE breakevenpercentage IS NOT NULL) o ON s.sku = o.sku
), best AS (
  SELECT *, row_number() OVER (
           PARTITION BY payer_account_id, location, sku, usage_type, operation, tenancy, service_code, level
           ORDER BY unit_cost NULLS FIRST, offertermcode NULLS FIRST, key NULLS FIRST,
                    on_demand_unit_cost NULLS FIRST) AS rn
  FROM options
), choice AS (
  SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code, units,
         hours_at_least, coalesce(unit_cost < on_demand_unit_cost, false) AS reserve,
         offertermcode, key, unit_cost, on_demand_unit_cost
  FROM best WHERE rn = 1
)
SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
       CASE WHEN reserve THEN key ELSE 'OnDemand' END AS option,
       CASE WHEN reserve THEN offertermcode END AS offertermcode,
       CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(units * hours_at_least) AS BIGINT) AS unit_hours,
       sum(units * CASE WHEN reserve THEN unit_cost ELSE on_demand_unit_cost END) AS plan_cost,
       sum(units * on_demand_unit_cost) AS on_demand_cost,
       sum(units * on_demand_unit_cost) - sum(units * CASE WHEN reserve THEN unit_cost ELSE on_demand_unit_cost END) AS savings
FROM choice
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
