"""Table schemas and the fixed lookup values the analytics rely on.

One definition per table: the canonical line-item schema drives both the
normalizing projection of raw reports and the typed reads of the written table.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
DOUBLE = T.DoubleType()
BIGINT = T.LongType()
# Report timestamps are UTC wall-clock values without a zone; keeping them as
# TIMESTAMP_NTZ makes every result independent of the session time zone.
TIMESTAMP = T.TimestampNTZType()
DATE = T.DateType()

# The 65 data columns of the canonical line-item table, in table order.
_LINE_ITEM_COLUMNS = [
    ("bill_invoice_id", STRING),
    ("bill_bill_type", STRING),
    ("bill_payer_account_id", STRING),
    ("bill_billing_period_start_date", TIMESTAMP),
    ("bill_billing_period_end_date", TIMESTAMP),
    ("line_item_usage_account_id", STRING),
    ("line_item_line_item_type", STRING),
    ("line_item_usage_start_date", TIMESTAMP),
    ("line_item_usage_end_date", TIMESTAMP),
    ("line_item_product_code", STRING),
    ("line_item_usage_type", STRING),
    ("line_item_operation", STRING),
    ("line_item_availability_zone", STRING),
    ("line_item_resource_id", STRING),
    ("line_item_usage_amount", DOUBLE),
    ("line_item_normalization_factor", DOUBLE),
    ("line_item_normalized_usage_amount", DOUBLE),
    ("line_item_unblended_rate", DOUBLE),
    ("line_item_unblended_cost", DOUBLE),
    ("line_item_blended_rate", DOUBLE),
    ("line_item_blended_cost", DOUBLE),
    ("line_item_line_item_description", STRING),
    ("product_product_name", STRING),
    ("product_description", STRING),
    ("product_from_location", STRING),
    ("product_from_location_type", STRING),
    ("product_instance_type", STRING),
    ("product_operating_system", STRING),
    ("product_location", STRING),
    ("product_location_type", STRING),
    ("product_memory", STRING),
    ("product_operation", STRING),
    ("product_pre_installed_sw", STRING),
    ("product_product_family", STRING),
    ("product_region", STRING),
    ("product_service_code", STRING),
    ("product_service_name", STRING),
    ("product_sku", STRING),
    ("product_tenancy", STRING),
    ("product_to_location", STRING),
    ("product_to_location_type", STRING),
    ("product_transfer_type", STRING),
    ("product_usage_type", STRING),
    ("product_vcpu", BIGINT),
    ("product_version", STRING),
    ("pricing_public_on_demand_cost", DOUBLE),
    ("pricing_public_on_demand_rate", DOUBLE),
    ("pricing_term", STRING),
    ("pricing_unit", STRING),
    ("reservation_amortized_upfront_cost_for_usage", DOUBLE),
    ("reservation_amortized_upfront_fee_for_billing_period", DOUBLE),
    ("reservation_effective_cost", DOUBLE),
    ("reservation_end_time", TIMESTAMP),
    ("reservation_modification_status", STRING),
    ("reservation_normalized_units_per_reservation", BIGINT),
    ("reservation_recurring_fee_for_usage", DOUBLE),
    ("reservation_start_time", TIMESTAMP),
    ("reservation_total_reserved_normalized_units", BIGINT),
    ("reservation_total_reserved_units", BIGINT),
    ("reservation_units_per_reservation", BIGINT),
    ("reservation_unused_amortized_upfront_fee_for_billing_period", DOUBLE),
    ("reservation_unused_normalized_unit_quantity", BIGINT),
    ("reservation_unused_quantity", DOUBLE),
    ("reservation_unused_recurring_fee", DOUBLE),
    ("reservation_upfront_value", DOUBLE),
]

LINE_ITEM_DATA = T.StructType([T.StructField(n, t, True) for n, t in _LINE_ITEM_COLUMNS])

# Partition keys of the written table, outermost first.
PARTITION_KEYS = (
    "bill_payer_account_id",
    "billing_period",
    "line_item_usage_account_id",
    "product_region",
)

# Full canonical table: the data columns plus the derived billing month.
LINE_ITEMS = T.StructType(LINE_ITEM_DATA.fields + [T.StructField("billing_period", DATE, True)])

# Raw-report columns that name the report's folder layout rather than a charge
# attribute; they stand in for a canonical value when the charge lacks it.
FOLDER_FALLBACKS = {"bill_payer_account_id": "accountid", "billing_period": "billingperiod"}

# Region given to charges without one (tax, global services).
GLOBAL_REGION = "global"

# Instance price list: 25 columns in file order.
INSTANCE_OFFERS = T.StructType(
    [
        T.StructField(n, t, True)
        for n, t in [
            ("sku", STRING),
            ("offertermcode", STRING),
            ("platform", STRING),
            ("tenancy", STRING),
            ("operation", STRING),
            ("usagetype", STRING),
            ("region", STRING),
            ("service", STRING),
            ("instancetype", STRING),
            ("operatingsystem", STRING),
            ("adjustedpriceperunit", DOUBLE),
            ("ondemandhourlycost", DOUBLE),
            ("breakevenpercentage", DOUBLE),
            ("upfrontfee", DOUBLE),
            ("leaseterm", BIGINT),
            ("purchaseoption", STRING),
            ("offeringclass", STRING),
            ("termtype", STRING),
            ("key", STRING),
            ("reservedinstancecost", DOUBLE),
            ("ondemandcostforterm", DOUBLE),
            ("costsavings", DOUBLE),
            ("percentsavings", DOUBLE),
            ("vcpu", DOUBLE),
            ("memory", DOUBLE),
        ]
    ]
)

# Raw capacity price list columns that pricing reads; all text.
CAPACITY_PRICE_COLUMNS = (
    "sku",
    "offertermcode",
    "ratecode",
    "termtype",
    "pricedescription",
    "endingrange",
    "priceperunit",
    "leasecontractlength",
    "purchaseoption",
    "offeringclass",
    "group",
    "usagetype",
    "servicename",
    "location",
)

# Usage that a reservation or reserved capacity can cover: on-demand rows whose
# service code is one of these and whose usage type matches the pattern
# (case-sensitive, anywhere in the text, \b a word boundary).
RESERVABLE_RULES = (
    ("AmazonEC2", r"\bBoxUsage\b|HeavyUsage|DedicatedUsage"),
    ("AmazonRDS", r"Multi-AZUsage|InstanceUsage"),
    ("AmazonElastiCache", r"NodeUsage"),
    ("AmazonRedshift", r"\bNode\b"),
    ("AmazonDynamoDB", r"\bWriteCapacityUnit-Hrs|\bReadCapacityUnit-Hrs"),
    ("AmazonES", r"ESInstance"),
)

# The service whose usage is provisioned capacity units, summed rather than
# counted as instances.
CAPACITY_SERVICE = "AmazonDynamoDB"

# Usage-type prefix code to region. The empty prefix (no code) means us-east-1.
REGION_CODES = (
    ("", "us-east-1"),
    ("USE1", "us-east-1"),
    ("USE2", "us-east-2"),
    ("USW1", "us-west-1"),
    ("USW2", "us-west-2"),
    ("UGW1", "us-gov-west-1"),
    ("UGE1", "us-gov-east-1"),
    ("CAN1", "ca-central-1"),
    ("APN1", "ap-northeast-1"),
    ("APN2", "ap-northeast-2"),
    ("APN3", "ap-northeast-3"),
    ("APS1", "ap-southeast-1"),
    ("APS2", "ap-southeast-2"),
    ("APS4", "ap-southeast-3"),
    ("APS3", "ap-south-1"),
    ("APE1", "ap-east-1"),
    ("SAE1", "sa-east-1"),
    ("EU", "eu-west-1"),
    ("EUC1", "eu-central-1"),
    ("EUW2", "eu-west-2"),
    ("EUW3", "eu-west-3"),
    ("EUN1", "eu-north-1"),
    ("EUS1", "eu-south-1"),
    ("MES1", "me-south-1"),
    ("CNN1", "cn-north-1"),
    ("CNN2", "cn-northwest-1"),
)

# A usage type starts with a region code when it begins with two or three
# letters, optional digits and a hyphen.
REGION_PREFIX_PATTERN = r"^([a-zA-Z]{2,3}[0-9]*)-"

# Hours in a lease year; leap days are not priced.
HOURS_PER_YEAR = 8760
