SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
  CAST(coalesce(max(CASE WHEN hours_at_least > 2904 - 1452 THEN level END), 0) AS BIGINT) AS p50,
  CAST(coalesce(max(CASE WHEN hours_at_least > 2904 - 2614 THEN level END), 0) AS BIGINT) AS p90,
  CAST(coalesce(max(CASE WHEN hours_at_least > 2904 - 2875 THEN level END), 0) AS BIGINT) AS p99
FROM curve_instances
GROUP BY ALL
