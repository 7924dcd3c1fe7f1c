WITH own AS (
  SELECT bill_payer_account_id AS payer, billing_period AS period, line_item_usage_account_id AS account,
         coalesce(sum(line_item_unblended_cost), 0) AS cost
  FROM line_items GROUP BY 1, 2, 3
), bills AS (
  SELECT payer, period, sum(cost) FILTER (account = payer) AS shared,
         sum(cost) FILTER (account <> payer AND cost > 0) AS members
  FROM own GROUP BY 1, 2
), allocated AS (
  SELECT own.*, CASE WHEN members IS NULL OR shared IS NULL THEN 0 WHEN account = own.payer THEN -cost
                     WHEN cost > 0 THEN shared * cost / members ELSE 0 END AS share
  FROM own JOIN bills ON own.payer = bills.payer AND own.period = bills.period
)
SELECT payer AS payer_account_id, period AS billing_period, account AS usage_account_id, cost AS own_cost,
       share AS allocated_cost, cost + share AS charged_cost
FROM allocated
