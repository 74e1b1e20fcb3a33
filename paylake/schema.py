"""Column names and schemas of the raw, delivered and processed payment tables."""

from pyspark.sql import types as T

# The ten business columns of a raw payment record, in delivery order.
BUSINESS_COLUMNS = (
    "transaction_id",
    "customer_id",
    "timestamp",
    "merchant",
    "amount",
    "currency",
    "payment_method",
    "country",
    "device",
    "category",
)

# Columns added when a delivered file is ingested.
DELIVERY_COLUMNS = ("source_file", "ingested_at")

# Columns the processed table appends to the business columns.
FEATURE_COLUMNS = ("amount_eur", "hour", "day_of_week", "is_weekend", "high_value", "international")

PROCESSED_COLUMNS = BUSINESS_COLUMNS + FEATURE_COLUMNS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

DELIVERED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PROCESSED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("amount_eur", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("high_value", T.BooleanType()),
        T.StructField("international", T.BooleanType()),
    ]
)
