SELECT sku, offertermcode, instancetype, region, upfrontfee,
       adjustedpriceperunit AS recurringhourlyfee, ondemandhourlycost, reservedinstancecost,
       percentsavings, leaseterm, purchaseoption, offeringclass
FROM instance_offers
WHERE instancetype = 'p2.8xlarge' AND service = 'AmazonEC2' AND platform = 'Windows with SQL Ent'
  AND tenancy = 'Shared' AND offeringclass = 'STANDARD' AND leaseterm = 1
ORDER BY reservedinstancecost ASC NULLS LAST, percentsavings DESC NULLS LAST, sku, offertermcode
