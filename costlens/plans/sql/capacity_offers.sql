-- Shared CTE: capacity offers derived from the raw capacity price list.
capacity_price_rows AS (
  SELECT *, CASE WHEN regexp_matches(trim(priceperunit), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                 THEN TRY_CAST(trim(priceperunit) AS DOUBLE) END AS price
  FROM capacity_prices
),
capacity_rates AS (
  SELECT sku, max(price) AS on_demand_rate, count(*) AS rate_rows
  FROM capacity_price_rows
  WHERE termtype = 'OnDemand' AND endingrange = 'Inf'
    AND NOT coalesce(contains(pricedescription, '(free tier)'), false)
  GROUP BY sku
),
capacity_reserved AS (
  SELECT sku, usagetype,
         TRY_CAST(regexp_extract(leasecontractlength, '^\s*([0-9]+)', 1) AS INTEGER) AS leaseterm,
         purchaseoption, location, servicename,
         max(offertermcode) AS offertermcode, max(ratecode) AS ratecode, max("group") AS platform,
         max(offeringclass) AS offeringclass,
         max(CASE WHEN pricedescription = 'Upfront Fee' THEN price END) AS upfrontfee,
         max(CASE WHEN pricedescription <> 'Upfront Fee' THEN price END) AS adjustedpriceperunit
  FROM capacity_price_rows
  WHERE termtype = 'Reserved'
  GROUP BY 1, 2, 3, 4, 5, 6
),
region_codes AS (
  SELECT * FROM (VALUES
    ('', 'us-east-1'), ('USE1', 'us-east-1'), ('USE2', 'us-east-2'), ('USW1', 'us-west-1'),
    ('USW2', 'us-west-2'), ('UGW1', 'us-gov-west-1'), ('UGE1', 'us-gov-east-1'),
    ('CAN1', 'ca-central-1'), ('APN1', 'ap-northeast-1'), ('APN2', 'ap-northeast-2'),
    ('APN3', 'ap-northeast-3'), ('APS1', 'ap-southeast-1'), ('APS2', 'ap-southeast-2'),
    ('APS4', 'ap-southeast-3'), ('APS3', 'ap-south-1'), ('APE1', 'ap-east-1'),
    ('SAE1', 'sa-east-1'), ('EU', 'eu-west-1'), ('EUC1', 'eu-central-1'), ('EUW2', 'eu-west-2'),
    ('EUW3', 'eu-west-3'), ('EUN1', 'eu-north-1'), ('EUS1', 'eu-south-1'), ('MES1', 'me-south-1'),
    ('CNN1', 'cn-north-1'), ('CNN2', 'cn-northwest-1')) t(code, region)
),
capacity_offer_base AS (
  SELECT r.*, rt.on_demand_rate AS ondemandhourlycost, rc.region,
         r.upfrontfee + (r.adjustedpriceperunit * r.leaseterm) * 8760 AS reservedinstancecost,
         (rt.on_demand_rate * r.leaseterm) * 8760 AS ondemandcostforterm
  FROM capacity_reserved r
  JOIN capacity_rates rt ON r.sku = rt.sku
  LEFT JOIN region_codes rc ON rc.code = regexp_extract(r.usagetype, '^([a-zA-Z]{2,3}[0-9]*)-', 1)
),
capacity_offers AS (
  SELECT sku, offertermcode, ratecode, platform, usagetype, region, servicename AS service,
         purchaseoption, offeringclass,
         CAST(leaseterm AS VARCHAR) || '::' || upper(replace(purchaseoption, ' ', '')) || '::' || upper(offeringclass) AS key,
         leaseterm, adjustedpriceperunit, ondemandhourlycost,
         CASE WHEN ondemandcostforterm <> 0 THEN reservedinstancecost / ondemandcostforterm END AS breakevenpercentage,
         upfrontfee, reservedinstancecost, ondemandcostforterm,
         ondemandcostforterm - reservedinstancecost AS costsavings,
         CASE WHEN ondemandcostforterm <> 0 THEN ((ondemandcostforterm - reservedinstancecost) * 100) / ondemandcostforterm END AS percentsavings
  FROM capacity_offer_base
)
