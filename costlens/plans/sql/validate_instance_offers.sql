WITH e AS (
  SELECT *,
         upfrontfee + (adjustedpriceperunit * leaseterm) * 8760 AS expected_reserved,
         (ondemandhourlycost * leaseterm) * 8760 AS expected_on_demand
  FROM instance_offers
), x AS (
  SELECT *,
         CASE WHEN expected_on_demand <> 0 THEN expected_reserved / expected_on_demand END AS expected_breakeven,
         expected_on_demand - expected_reserved AS expected_savings,
         CASE WHEN expected_on_demand <> 0 THEN (expected_on_demand - expected_reserved) * 100 / expected_on_demand END AS expected_percent
  FROM e
)
SELECT sku, offertermcode, expected_reserved, expected_on_demand, expected_breakeven,
  (  (reservedinstancecost IS NULL AND expected_reserved IS NULL) OR coalesce(abs(reservedinstancecost - expected_reserved) <= 1e-6 * greatest(abs(reservedinstancecost), abs(expected_reserved)), false))
  AND ((ondemandcostforterm IS NULL AND expected_on_demand IS NULL) OR coalesce(abs(ondemandcostforterm - expected_on_demand) <= 1e-6 * greatest(abs(ondemandcostforterm), abs(expected_on_demand)), false))
  AND ((costsavings IS NULL AND expected_savings IS NULL) OR coalesce(abs(costsavings - expected_savings) <= 1e-6 * greatest(abs(costsavings), abs(expected_savings)), false))
  AND ((breakevenpercentage IS NULL AND expected_breakeven IS NULL) OR coalesce(abs(breakevenpercentage - expected_breakeven) <= 1e-6 * greatest(abs(breakevenpercentage), abs(expected_breakeven)), false))
  AND ((percentsavings IS NULL AND expected_percent IS NULL) OR coalesce(abs(percentsavings - expected_percent) <= 1e-6 * greatest(abs(percentsavings), abs(expected_percent)), false))
  AND coalesce(key = CAST(leaseterm AS VARCHAR) || '::' || upper(replace(purchaseoption, ' ', '')) || '::' || offeringclass, false)
  AS consistent
FROM x
