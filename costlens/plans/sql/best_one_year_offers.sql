SELECT sku, offertermcode, instancetype, vcpu, memory, region, upfrontfee,
       adjustedpriceperunit AS recurringhourlyfee, ondemandhourlycost, reservedinstancecost,
       percentsavings, leaseterm, purchaseoption, offeringclass
FROM instance_offers
WHERE service = 'AmazonEC2' AND operatingsystem = 'Linux' AND tenancy = 'Shared'
  AND offeringclass = 'STANDARD' AND leaseterm = 1 AND vcpu >= 8 AND memory >= 32
  AND NOT starts_with(instancetype, 't2') AND NOT starts_with(region, 'us-gov')
ORDER BY reservedinstancecost ASC NULLS LAST, percentsavings DESC NULLS LAST, sku, offertermcode
