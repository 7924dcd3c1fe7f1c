SELECT payer_account_id, resource_id, hour, CAST(usage AS DOUBLE) AS usage FROM hourly
