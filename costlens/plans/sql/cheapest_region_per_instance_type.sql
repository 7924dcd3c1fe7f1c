WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY service, instancetype, platform, tenancy, leaseterm, purchaseoption, offeringclass
           ORDER BY reservedinstancecost, region NULLS FIRST) AS rn,
         count(DISTINCT region) OVER (
           PARTITION BY service, instancetype, platform, tenancy, leaseterm, purchaseoption, offeringclass) AS region_count
  FROM instance_offers WHERE reservedinstancecost IS NOT NULL
)
SELECT service, instancetype, platform, tenancy, leaseterm, purchaseoption, offeringclass,
       region, reservedinstancecost, region_count
FROM ranked WHERE rn = 1
