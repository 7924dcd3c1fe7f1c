WITH info AS (
  SELECT line_item_usage_account_id AS usage_account_id, product_region AS region,
         product_usage_type AS usage_type, max(product_sku) AS sku,
         list_sort(list(DISTINCT line_item_resource_id) FILTER (WHERE line_item_resource_id IS NOT NULL)) AS resource_ids,
         coalesce(sum(CAST(line_item_usage_amount AS DECIMAL(38,10))), 0) AS total
  FROM capacity_rows GROUP BY 1, 2, 3
), curve AS (
  SELECT *, sum(hours) OVER (PARTITION BY usage_account_id, region, usage_type ORDER BY level DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hours_at_least
  FROM (SELECT usage_account_id, region, usage_type, CAST(floor(units) AS BIGINT) AS level, count(*) AS hours
        FROM capacity_units WHERE floor(units) > 0 GROUP BY 1, 2, 3, 4)
), priced AS (
  SELECT i.*, o.offertermcode AS o_offertermcode, o.region AS o_region, o.service AS o_service,
         o.platform AS o_platform, o.leaseterm AS o_leaseterm, o.purchaseoption AS o_purchaseoption,
         o.offeringclass AS o_offeringclass, o.percentsavings AS o_percentsavings,
         o.breakevenpercentage AS o_breakevenpercentage, o.ondemandhourlycost AS o_ondemandhourlycost,
         o.upfrontfee AS o_upfrontfee, o.adjustedpriceperunit AS o_adjustedpriceperunit,
         o.reservedinstancecost AS o_reservedinstancecost, o.ondemandcostforterm AS o_ondemandcostforterm,
         o.costsavings AS o_costsavings
  FROM info i LEFT JOIN capacity_offers o ON i.sku = o.sku
), sized AS (
  SELECT p.*,
    coalesce((SELECT max(c.level) FROM curve c
              WHERE c.usage_account_id IS NOT DISTINCT FROM p.usage_account_id
                AND c.region IS NOT DISTINCT FROM p.region
                AND c.usage_type IS NOT DISTINCT FROM p.usage_type
                AND p.o_breakevenpercentage IS NOT NULL
                AND c.hours_at_least >= p.o_breakevenpercentage * 2904 - 1e-9), 0) AS q
  FROM priced p
)
SELECT usage_account_id, region, usage_type, sku, o_offertermcode AS offertermcode,
       coalesce(o_region, region) AS location, o_service AS service, o_platform AS platform,
       CAST(o_leaseterm AS INTEGER) AS lease_term, o_purchaseoption AS purchase_option,
       o_offeringclass AS offering_class, o_percentsavings AS percent_savings,
       o_breakevenpercentage AS breakeven,
       o_ondemandhourlycost * 100 AS on_demand_rate, o_upfrontfee * 100 AS upfront_fee,
       o_adjustedpriceperunit * 100 AS recurring_rate, o_reservedinstancecost * 100 AS reserved_cost,
       o_ondemandcostforterm * 100 AS on_demand_cost, o_costsavings * 100 AS savings,
       CAST(total AS DOUBLE) AS total_usage, CAST(floor(q / 100) AS BIGINT) AS blocks,
       CAST(total AS DOUBLE) / 2904.0 AS average_usage, resource_ids
FROM sized
