WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku
           ORDER BY percentsavings DESC, reservedinstancecost ASC NULLS LAST, offertermcode) AS rn
  FROM instance_offers WHERE percentsavings IS NOT NULL
)
SELECT sku, offertermcode, key, percentsavings, reservedinstancecost FROM ranked WHERE rn = 1
