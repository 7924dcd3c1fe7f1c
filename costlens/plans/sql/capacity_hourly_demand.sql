WITH grid AS (
  SELECT g.usage_account_id, g.region, g.usage_type, h.hour
  FROM (SELECT DISTINCT usage_account_id, region, usage_type FROM capacity_units) g,
       (SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-05-01', INTERVAL 1 HOUR)) AS hour) h
)
SELECT grid.usage_account_id, grid.region, grid.usage_type, grid.hour,
       CAST(coalesce(u.units, 0) AS DOUBLE) AS units
FROM grid LEFT JOIN capacity_units u
  ON grid.usage_account_id IS NOT DISTINCT FROM u.usage_account_id
 AND grid.region IS NOT DISTINCT FROM u.region
 AND grid.usage_type IS NOT DISTINCT FROM u.usage_type
 AND grid.hour = u.hour
