WITH monthly AS (
  SELECT bill_payer_account_id AS payer, line_item_product_code AS code, billing_period AS period,
         CAST(sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) AS DOUBLE) AS cost
  FROM line_items WHERE billing_period IS NOT NULL GROUP BY 1, 2, 3
), groups AS (
  SELECT payer, code, min(period) AS first_period, arg_max(cost, period) AS last_cost, count(*) AS observed,
         (SELECT max(period) FROM monthly) AS last_period
  FROM monthly GROUP BY 1, 2
), months AS (  -- one month more than there is: the one to foretell
  SELECT g.payer, g.code, CAST(m.period AS DATE) AS period, day(last_day(m.period)) AS days,
         datediff('month', first_period, m.period) AS n, coalesce(cost, 0) AS cost
  FROM groups g, LATERAL (SELECT unnest(generate_series(first_period, last_period + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS period) m
  LEFT JOIN monthly c ON c.payer = g.payer AND c.code IS NOT DISTINCT FROM g.code AND c.period = m.period
), ways AS (
  SELECT * FROM (VALUES (0, 1.0, false), (1, 0.7, false), (2, 0.5, false), (3, 1.0, true), (4, 0.7, true), (5, 0.5, true)) w(way, weight, per_day)
), foretold AS (
  SELECT t.payer, t.code, way, t.period, t.cost,
         sum(CASE WHEN b.n = 0 THEN 1 ELSE weight END * pow(1 - weight, t.n - 1 - b.n)
             * b.cost / CASE WHEN per_day THEN b.days ELSE 1 END) * CASE WHEN per_day THEN t.days ELSE 1 END AS expected
  FROM ways, months t JOIN months b ON b.payer = t.payer AND b.code IS NOT DISTINCT FROM t.code AND b.n < t.n
  GROUP BY t.payer, t.code, way, per_day, t.period, t.cost, t.days
), chosen AS (
  SELECT f.payer, f.code, way, arg_max(expected, f.period) AS forecast,
         round(coalesce(sum(abs(expected - cost)) FILTER (f.period <= last_period), 0), 6) AS off
  FROM foretold f JOIN groups g ON g.payer = f.payer AND g.code IS NOT DISTINCT FROM f.code GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY f.payer, f.code ORDER BY off, way) = 1
)
SELECT g.payer AS payer_account_id, g.code AS product_code,
       CAST(last_period + INTERVAL 1 MONTH AS DATE) AS forecast_month, forecast AS forecast_cost, last_cost,
       datediff('month', first_period, last_period) + 1 AS months_in_series, observed AS months_observed
FROM groups g JOIN chosen c ON c.payer = g.payer AND c.code IS NOT DISTINCT FROM g.code
