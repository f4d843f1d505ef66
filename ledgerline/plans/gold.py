"""Gold: the date, customer and product dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import date_key, item_part, month_label, name_part, sales_amount, year_month
from ledgerline.operators import extend_dimension, merge_into, merge_replacing, splittable
from ledgerline.schemas import (
    AMOUNT,
    CUSTOMER_KEY,
    DIM_CUSTOMER_COLUMNS,
    DIM_DATE_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_COLUMNS,
    MONEY,
    ORDER_KEY,
    PRODUCT_KEY,
)

DIM_DATE = T.StructType(
    [
        T.StructField("OrderDate", T.DateType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("mmmyyyy", T.StringType()),
        T.StructField("yyyymm", T.StringType()),
        T.StructField("DateKey", T.IntegerType()),
    ]
)
DIM_CUSTOMER = T.StructType(
    [T.StructField(c, T.StringType()) for c in DIM_CUSTOMER_COLUMNS[:-1]]
    + [T.StructField("CustomerID", T.LongType())]
)
DIM_PRODUCT = T.StructType(
    [T.StructField(c, T.StringType()) for c in DIM_PRODUCT_COLUMNS[:-1]]
    + [T.StructField("ProductID", T.LongType())]
)
FACT = T.StructType(
    [
        T.StructField("SalesOrderNumber", T.StringType()),
        T.StructField("SalesOrderLineNumber", T.IntegerType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("OrderDate", T.DateType()),
        T.StructField("DateKey", T.IntegerType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("UnitPrice", MONEY),
        T.StructField("Tax", MONEY),
        T.StructField("SalesAmount", AMOUNT),
    ]
)
DATE_KEY_FIELD = T.StructType([T.StructField("DateKey", T.IntegerType())])


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Date dimension ---------------------------------------------------------------


def date_attributes(df: DataFrame, col: str = "OrderDate") -> DataFrame:
    """Add ``DateKey, Day, Month, Year, mmmyyyy, yyyymm`` for a date column."""
    day = F.col(col)
    return df.withColumns(
        {
            "DateKey": date_key(day),
            "Day": F.dayofmonth(day),
            "Month": F.month(day),
            "Year": F.year(day),
            "mmmyyyy": month_label(day),
            "yyyymm": year_month(day),
        }
    )


def observed_dates(silver: DataFrame) -> DataFrame:
    """One row per distinct non-NULL Silver order date, with its attributes.
    Only observed dates: this is not a gap-free calendar."""
    dates = silver.select("OrderDate").filter(F.col("OrderDate").isNotNull()).distinct()
    return date_attributes(dates).select(*DIM_DATE_COLUMNS)


def with_date_key(existing: DataFrame) -> DataFrame:
    """An older date dimension brought to the current layout: ``DateKey``
    (int, NULL) is added last unless a column of that name exists in any
    letter case."""
    if "datekey" in {c.lower() for c in existing.columns}:
        return existing
    return existing.withColumn("DateKey", F.lit(None).cast("int"))


def build_date_dimension(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge the observed dates into the dimension on ``OrderDate``.

    A stored row whose date is observed is replaced by the source row (which
    backfills its DateKey); unseen dates are inserted; every other stored
    row, including undated ones, stays as it was.
    """
    source = observed_dates(silver)
    if existing is None:
        return source
    return merge_into(with_date_key(existing).select(*DIM_DATE_COLUMNS), source, ["OrderDate"])


# Customer and product dimensions ---------------------------------------------------


def split_name(df: DataFrame, col: str = "CustomerName") -> DataFrame:
    """Add ``First`` and ``Last``: the first and second pieces of ``col`` split
    at every space (``Last`` is NULL for one word, '' after a double space)."""
    name = F.col(col)
    return df.withColumns({"First": name_part(name, 0), "Last": name_part(name, 1)})


def split_item(df: DataFrame, col: str = "Item") -> DataFrame:
    """Add ``ItemName`` and ``ItemSize``: the first and second comma-separated
    pieces of ``col``, space-trimmed; later pieces (a colour) are dropped."""
    item = F.col(col)
    return df.withColumns({"ItemName": item_part(item, 0), "ItemSize": item_part(item, 1)})


def customer_attributes(members: DataFrame) -> DataFrame:
    return split_name(members, "CustomerName")


def product_attributes(members: DataFrame) -> DataFrame:
    return split_item(members, "Item")


def build_customer_dimension(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Existing customers unchanged plus one row per new name + e-mail pair,
    keyed above the current maximum in code-point order of the pair."""
    existing = existing if existing is not None else empty(silver.sparkSession, DIM_CUSTOMER)
    stage = silver.select(*CUSTOMER_KEY)
    dim = extend_dimension(existing.select(*DIM_CUSTOMER_COLUMNS), stage, CUSTOMER_KEY, "CustomerID", customer_attributes)
    return dim.select(*DIM_CUSTOMER_COLUMNS)


def build_product_dimension(silver: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Existing products unchanged plus one row per new non-NULL item text,
    keyed above the current maximum in code-point order of the item."""
    existing = existing if existing is not None else empty(silver.sparkSession, DIM_PRODUCT)
    stage = silver.select(*PRODUCT_KEY).filter(F.col("Item").isNotNull())
    dim = extend_dimension(existing.select(*DIM_PRODUCT_COLUMNS), stage, PRODUCT_KEY, "ProductID", product_attributes)
    return dim.select(*DIM_PRODUCT_COLUMNS)


# Sales fact ------------------------------------------------------------------------


def lookup_customer(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``CustomerID`` by exact name + e-mail; NULL matches nothing."""
    ids = dim.filter(F.col("CustomerName").isNotNull() & F.col("Email").isNotNull())
    ids = ids.groupBy(*CUSTOMER_KEY).agg(F.min("CustomerID").alias("CustomerID"))
    return lines.join(splittable(ids), CUSTOMER_KEY, "left")


def lookup_product(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``ProductID`` by exact item text; a NULL item gets NULL."""
    ids = dim.filter(F.col("Item").isNotNull()).groupBy("Item").agg(F.min("ProductID").alias("ProductID"))
    return lines.join(splittable(ids), "Item", "left")


def lookup_date(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Replace ``OrderDate`` and add ``DateKey``, both taken from the date row
    with equal date, so a date missing from the dimension nulls both.

    The lookup holds at most one row per calendar day (parsed dates have
    four-digit years), a bound independent of the number of sales, so it is
    broadcast and the sales lines are never shuffled for it."""
    dates = (
        dim.filter(F.col("OrderDate").isNotNull())
        .groupBy("OrderDate")
        .agg(F.max("DateKey").alias("DateKey"))
        .select(F.col("OrderDate").alias("_dim_OrderDate"), "DateKey")
    )
    dates = F.broadcast(dates)
    joined = lines.join(dates, lines["OrderDate"] == dates["_dim_OrderDate"], "left")
    return joined.drop("OrderDate").withColumnRenamed("_dim_OrderDate", "OrderDate")


def build_fact(silver: DataFrame, customers: DataFrame | None, products: DataFrame | None, dates: DataFrame | None) -> DataFrame:
    """One row per Silver line with the dimension keys and ``SalesAmount``.

    The columns that come from a dimension given as ``None`` are left out."""
    keyed = silver.select(*ORDER_KEY, "OrderDate", *CUSTOMER_KEY, "Item", "Quantity", "UnitPrice", "Tax")
    missing = set()
    for dim, lookup, columns in (
        (customers, lookup_customer, {"CustomerID"}),
        (products, lookup_product, {"ProductID"}),
        (dates, lookup_date, {"OrderDate", "DateKey"}),
    ):
        if dim is None:
            missing |= columns
        else:
            keyed = lookup(keyed, dim)
    amount = sales_amount(F.col("Quantity"), F.col("UnitPrice"), F.col("Tax"))
    return keyed.withColumn("SalesAmount", amount).select(*[c for c in FACT_COLUMNS if c not in missing])


def merge_fact(existing: DataFrame, fact: DataFrame) -> DataFrame:
    """Upsert the fact on the order key: matched rows are replaced, unmatched
    stored rows kept, new rows inserted."""
    return merge_replacing(existing.select(*FACT_COLUMNS), fact, ORDER_KEY)
