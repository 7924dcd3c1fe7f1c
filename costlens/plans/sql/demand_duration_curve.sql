SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code,
       CAST(level AS BIGINT) AS level, CAST(hours_at_least AS BIGINT) AS hours_at_least
FROM curve_instances
