-- Per raw report table: canonical data columns no raw column matches, and raw
-- columns matching no canonical column. Names match on lower-cased letters and
-- digits.
WITH canonical AS (
  SELECT name, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS match FROM (VALUES
    ('bill_invoice_id'), ('bill_bill_type'), ('bill_payer_account_id'), ('bill_billing_period_start_date'),
    ('bill_billing_period_end_date'), ('line_item_usage_account_id'), ('line_item_line_item_type'), ('line_item_usage_start_date'),
    ('line_item_usage_end_date'), ('line_item_product_code'), ('line_item_usage_type'), ('line_item_operation'),
    ('line_item_availability_zone'), ('line_item_resource_id'), ('line_item_usage_amount'), ('line_item_normalization_factor'),
    ('line_item_normalized_usage_amount'), ('line_item_unblended_rate'), ('line_item_unblended_cost'), ('line_item_blended_rate'),
    ('line_item_blended_cost'), ('line_item_line_item_description'), ('product_product_name'), ('product_description'),
    ('product_from_location'), ('product_from_location_type'), ('product_instance_type'), ('product_operating_system'),
    ('product_location'), ('product_location_type'), ('product_memory'), ('product_operation'),
    ('product_pre_installed_sw'), ('product_product_family'), ('product_region'), ('product_service_code'),
    ('product_service_name'), ('product_sku'), ('product_tenancy'), ('product_to_location'),
    ('product_to_location_type'), ('product_transfer_type'), ('product_usage_type'), ('product_vcpu'),
    ('product_version'), ('pricing_public_on_demand_cost'), ('pricing_public_on_demand_rate'), ('pricing_term'),
    ('pricing_unit'), ('reservation_amortized_upfront_cost_for_usage'), ('reservation_amortized_upfront_fee_for_billing_period'), ('reservation_effective_cost'),
    ('reservation_end_time'), ('reservation_modification_status'), ('reservation_normalized_units_per_reservation'), ('reservation_recurring_fee_for_usage'),
    ('reservation_start_time'), ('reservation_total_reserved_normalized_units'), ('reservation_total_reserved_units'), ('reservation_units_per_reservation'),
    ('reservation_unused_amortized_upfront_fee_for_billing_period'), ('reservation_unused_normalized_unit_quantity'), ('reservation_unused_quantity'), ('reservation_unused_recurring_fee'),
    ('reservation_upfront_value')
  ) t(name)
), source AS (
  SELECT 'cur_parquet' AS table_name, column_name AS name FROM (DESCRIBE cur_parquet)
  UNION ALL
  SELECT 'cur_csv', column_name FROM (DESCRIBE cur_csv)
), matched AS (
  SELECT s.table_name, s.name, regexp_replace(lower(s.name), '[^a-z0-9]', '', 'g') AS match FROM source s
), tables AS (
  SELECT DISTINCT table_name FROM source
)
SELECT t.table_name,
       coalesce((SELECT list_sort(list(c.name)) FROM canonical c
         WHERE c.match NOT IN (SELECT m.match FROM matched m WHERE m.table_name = t.table_name)),
         CAST([] AS VARCHAR[])) AS missing,
       coalesce((SELECT list_sort(list(m.name)) FROM matched m
         WHERE m.table_name = t.table_name AND m.match NOT IN (SELECT c.match FROM canonical c)),
         CAST([] AS VARCHAR[])) AS unmapped
FROM tables t
