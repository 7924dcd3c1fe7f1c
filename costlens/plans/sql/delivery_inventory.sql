WITH notices AS (
  SELECT DISTINCT * FROM report_files WHERE file_kind = 'data' AND payer_account_id IS NOT NULL
), latest_version AS (
  SELECT payer_account_id, billing_period, delivery_id, object_key, object_size,
         row_number() OVER (PARTITION BY payer_account_id, billing_period, delivery_id, object_key
                            ORDER BY modified_at DESC, etag DESC) AS rn
  FROM notices
), per_delivery AS (
  SELECT payer_account_id, billing_period, delivery_id,
         count(DISTINCT object_key) AS files,
         count(DISTINCT (object_key, etag)) AS versions,
         min(noticed_at) AS first_noticed, max(noticed_at) AS last_noticed
  FROM notices GROUP BY 1, 2, 3
), bytes AS (
  SELECT payer_account_id, billing_period, delivery_id, sum(object_size) AS bytes
  FROM latest_version WHERE rn = 1 GROUP BY 1, 2, 3
)
SELECT p.payer_account_id, p.billing_period, p.delivery_id, p.files, p.versions,
       CAST(b.bytes AS BIGINT) AS bytes, p.first_noticed, p.last_noticed,
       p.delivery_id = max(p.delivery_id) OVER (PARTITION BY p.payer_account_id, p.billing_period) AS is_latest
FROM per_delivery p
JOIN bytes b ON p.payer_account_id = b.payer_account_id AND p.billing_period IS NOT DISTINCT FROM b.billing_period
            AND p.delivery_id IS NOT DISTINCT FROM b.delivery_id
