SELECT payer_account_id, location, sku, usage_type, operation, tenancy, service_code, hour,
       instances, CAST(usage AS DOUBLE) AS usage
FROM fleet
