WITH daily AS (
  SELECT bill_payer_account_id AS payer_account_id, line_item_product_code AS product_code,
         CAST(line_item_usage_start_date AS DATE) AS usage_date,
         CAST(coalesce(sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) FILTER (is_daily), 0) AS DOUBLE) AS usage,
         CAST(coalesce(sum(CAST(line_item_unblended_cost AS DECIMAL(38,10))) FILTER (NOT is_daily), 0) AS DOUBLE) AS monthly
  FROM (SELECT *, coalesce(line_item_line_item_type IN ('Usage', 'DiscountedUsage'), true) AS is_daily FROM line_items)
  WHERE line_item_usage_start_date IS NOT NULL GROUP BY 1, 2, 3
), spans AS (
  SELECT payer_account_id, product_code, min(usage_date) AS first_day, max(usage_date) AS last_day
  FROM daily GROUP BY 1, 2
), grid AS (
  SELECT s.payer_account_id, s.product_code, CAST(d AS DATE) AS usage_date
  FROM spans s, LATERAL (SELECT unnest(range(s.first_day, s.last_day + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
), series AS (
  SELECT g.payer_account_id, g.product_code, g.usage_date, coalesce(d.usage, 0.0) AS usage, coalesce(d.monthly, 0.0) AS monthly
  FROM grid g LEFT JOIN daily d
    ON g.payer_account_id IS NOT DISTINCT FROM d.payer_account_id
   AND g.product_code IS NOT DISTINCT FROM d.product_code
   AND g.usage_date = d.usage_date
), stats AS (
  SELECT *, avg(usage) OVER w AS usual, stddev_pop(usage) OVER w AS stddev, count(usage) OVER w AS history,
         lag(monthly) OVER (PARTITION BY payer_account_id, product_code, day(usage_date) ORDER BY usage_date) AS month_before
  FROM series
  WINDOW w AS (PARTITION BY payer_account_id, product_code ORDER BY usage_date
               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT payer_account_id, product_code, usage_date, usage + monthly AS cost,
       usual + coalesce(month_before, 0.0) AS expected_cost, stddev,
       CASE WHEN stddev > 0 THEN (usage - usual) / stddev END AS z_score,
       coalesce(history >= 7 AND abs(usage - usual) >= 1.0
                AND coalesce(abs(CASE WHEN stddev > 0 THEN (usage - usual) / stddev END) > 3.0, stddev = 0), false)
       OR coalesce(abs(monthly - month_before) >= 1.0
                   AND abs(monthly - month_before) > 0.5 * abs(month_before), false) AS is_anomaly
FROM stats
