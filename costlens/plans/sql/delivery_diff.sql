WITH charges AS (
  SELECT bill_payer_account_id AS payer, bill_billing_period_start_date AS period, delivery_id,
         identity_line_item_id AS charge, sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS cost
  FROM cur_parquet GROUP BY 1, 2, 3, 4
), totals AS (
  SELECT payer, period, delivery_id, sum(cost) AS total FROM charges GROUP BY 1, 2, 3
), ordered AS (
  SELECT *, lag(delivery_id) OVER w AS previous_delivery_id, total - lag(total) OVER w AS cost_delta
  FROM totals WINDOW w AS (PARTITION BY payer, period ORDER BY delivery_id)
)
SELECT o.payer AS payer_account_id, o.period AS billing_period_start, o.delivery_id,
       o.previous_delivery_id,
       (SELECT count(*) FROM charges c WHERE c.payer = o.payer AND c.period = o.period AND c.delivery_id = o.delivery_id
          AND c.charge NOT IN (SELECT p.charge FROM charges p WHERE p.payer = o.payer AND p.period = o.period AND p.delivery_id = o.previous_delivery_id)) AS added,
       (SELECT count(*) FROM charges p WHERE p.payer = o.payer AND p.period = o.period AND p.delivery_id = o.previous_delivery_id
          AND p.charge NOT IN (SELECT c.charge FROM charges c WHERE c.payer = o.payer AND c.period = o.period AND c.delivery_id = o.delivery_id)) AS removed,
       (SELECT count(*) FROM charges c JOIN charges p ON c.charge = p.charge
          WHERE c.payer = o.payer AND c.period = o.period AND c.delivery_id = o.delivery_id
            AND p.payer = o.payer AND p.period = o.period AND p.delivery_id = o.previous_delivery_id
            AND c.cost IS DISTINCT FROM p.cost) AS changed,
       CAST(o.cost_delta AS DOUBLE) AS cost_delta
FROM ordered o
WHERE o.previous_delivery_id IS NOT NULL
