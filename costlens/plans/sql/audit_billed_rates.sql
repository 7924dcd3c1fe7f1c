WITH instance_prices AS (
  SELECT sku, max(ondemandhourlycost) AS price FROM instance_offers GROUP BY 1 HAVING price IS NOT NULL
), capacity_skus AS (
  SELECT sku, max(CAST(priceperunit AS DOUBLE)) AS price FROM capacity_prices
  WHERE termtype = 'OnDemand' AND endingrange = 'Inf' AND pricedescription NOT LIKE '%(free tier)%' GROUP BY 1
), listed AS (
  FROM instance_prices UNION ALL FROM capacity_skus WHERE sku NOT IN (SELECT sku FROM instance_prices)
), checked AS (
  SELECT bill_payer_account_id, billing_period, sku, price, line_item_unblended_cost AS cost,
         line_item_usage_amount * price AS listed_cost
  FROM line_items JOIN listed ON product_sku = sku
  WHERE pricing_term = 'OnDemand' AND line_item_line_item_type = 'Usage'
    AND line_item_usage_amount IS NOT NULL AND line_item_unblended_cost IS NOT NULL
)
SELECT bill_payer_account_id AS payer_account_id, billing_period, sku, price AS list_price,
       count(*) AS line_item_count, sum(cost) AS billed_cost, sum(listed_cost) AS list_cost,
       count(*) FILTER (abs(cost - listed_cost) > 0.000001) AS deviating_items,
       coalesce(sum(cost - listed_cost) FILTER (abs(cost - listed_cost) > 0.000001), 0) AS overcharge
FROM checked GROUP BY 1, 2, 3, 4
