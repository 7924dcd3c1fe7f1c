WITH region_codes AS (
  SELECT * FROM (VALUES
    ('', 'us-east-1'), ('USE1', 'us-east-1'), ('USE2', 'us-east-2'), ('USW1', 'us-west-1'),
    ('USW2', 'us-west-2'), ('UGW1', 'us-gov-west-1'), ('UGE1', 'us-gov-east-1'),
    ('CAN1', 'ca-central-1'), ('APN1', 'ap-northeast-1'), ('APN2', 'ap-northeast-2'),
    ('APN3', 'ap-northeast-3'), ('APS1', 'ap-southeast-1'), ('APS2', 'ap-southeast-2'),
    ('APS4', 'ap-southeast-3'), ('APS3', 'ap-south-1'), ('APE1', 'ap-east-1'),
    ('SAE1', 'sa-east-1'), ('EU', 'eu-west-1'), ('EUC1', 'eu-central-1'), ('EUW2', 'eu-west-2'),
    ('EUW3', 'eu-west-3'), ('EUN1', 'eu-north-1'), ('EUS1', 'eu-south-1'), ('MES1', 'me-south-1'),
    ('CNN1', 'cn-north-1'), ('CNN2', 'cn-northwest-1')) t(code, region)
), types AS (
  SELECT DISTINCT line_item_usage_type AS usage_type,
         regexp_extract(line_item_usage_type, '^([a-zA-Z]{2,3}[0-9]*)-', 1) AS prefix
  FROM line_items WHERE line_item_usage_type IS NOT NULL
)
SELECT t.usage_type, t.prefix, r.region FROM types t LEFT JOIN region_codes r ON r.code = t.prefix
