"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# The seven columns that make up one sale record.
SALE_COLUMNS = [
    "sale_id",
    "customer_id",
    "product_id",
    "quantity",
    "sale_date",
    "sale_amount",
    "region",
]

STAGING = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_amount", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SALES = T.StructType([f for f in STAGING.fields if f.name in SALE_COLUMNS])

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_price", T.DoubleType()),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("count_sales", T.LongType()),
        T.StructField("sum_sales", T.LongType()),
        T.StructField("average_sale_amount", T.DecimalType(18, 1)),
    ]
)

# History rows as stored: 32-bit count and sum, a double average and the run date.
HISTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("count_sales", T.IntegerType()),
        T.StructField("sum_sales", T.IntegerType()),
        T.StructField("average_sale_amount", T.DoubleType()),
        T.StructField("insert_date", T.DateType()),
    ]
)

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]


def conform(df, schema: T.StructType):
    """Bind columns by name and cast each to its declared type, dropping any others."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
