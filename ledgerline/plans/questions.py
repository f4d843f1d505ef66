"""Business questions over the star.

Revenue is ``sum(SalesAmount)``, volume is ``sum(Quantity)``, an order is a
distinct ``SalesOrderNumber``; sums ignore NULLs.  Rankings break ties by the
entity key.

Where a question only sums, the fact is first aggregated on the foreign key
it needs, so the join to a dimension sees one row per key instead of one per
sale, and only the dimensions a question reads are joined.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import sales_amount, year_month
from ledgerline.operators import rank_within
from ledgerline.plans.star import (
    CUSTOMER_ATTRIBUTES,
    DATE_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    Star,
    customer_lookup,
    date_lookup,
    product_lookup,
)
from ledgerline.schemas import DEFAULT_MEASURES, SUMMABLE_MEASURES
from ledgerline.session import materialize

REVENUE = "decimal(28,2)"
TAX_TOTAL = "decimal(28,4)"


def _partial_sums(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("volume"),
        F.sum("SalesAmount").alias("revenue"),
    )


def _final_sums() -> list[Column]:
    return [
        F.sum("lines").cast("long").alias("lines"),
        F.sum("volume").cast("long").alias("volume"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    ]


def _orders(col: str = "SalesOrderNumber") -> Column:
    return F.count_distinct(F.col(col)).alias("orders")


# Totals and averages -----------------------------------------------------------------


def sales_totals(star: Star) -> DataFrame:
    """Revenue, volume, tax, lines and orders of all sales."""
    return star.fact.agg(
        F.sum("SalesAmount").cast(REVENUE).alias("revenue"),
        F.sum("Quantity").cast("long").alias("volume"),
        F.sum("Tax").cast(TAX_TOTAL).alias("tax"),
        F.count(F.lit(1)).alias("lines"),
        _orders(),
    )


def sales_averages(star: Star) -> DataFrame:
    """Mean amount and quantity per line over non-NULL values, unrounded."""
    def mean(c: str) -> Column:
        # The sum is exact (decimal or bigint); only the quotient is a double.
        return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double")).alias(f"avg_{c}")

    return star.fact.agg(mean("SalesAmount"), mean("Quantity")).select(
        F.col("avg_SalesAmount").alias("avg_amount"), F.col("avg_Quantity").alias("avg_quantity")
    )


# Periods -------------------------------------------------------------------------------

PERIOD_COLUMNS = {"day": ["DateKey"], "month": ["yyyymm", "mmmyyyy"], "year": ["Year"]}


def sales_by_period(star: Star, grain: str = "year") -> DataFrame:
    """Lines, volume and revenue per day (``DateKey``), month (``yyyymm``,
    ``mmmyyyy``) or ``Year`` of the linked date row.  Sales without a linked
    date form one row with a NULL period."""
    by = PERIOD_COLUMNS[grain]
    daily = _partial_sums(star.fact, ["DateKey"])
    if grain == "day":
        return daily.select(*by, *[F.col(c).cast(t).alias(c) for c, t in (("lines", "long"), ("volume", "long"), ("revenue", REVENUE))])
    linked = daily.join(date_lookup(star), "DateKey", "left")
    return linked.groupBy(*by).agg(*_final_sums())


def compare_periods(star: Star, offset: int = 1) -> DataFrame:
    """Month revenue against the calendar month ``offset`` months earlier.

    ``prev_revenue`` is NULL when that month had no sales (never the nearest
    earlier month with sales); ``change`` and ``pct_change`` are then NULL, and
    ``pct_change`` also when ``prev_revenue`` is 0.
    """
    monthly = sales_by_period(star, "month").filter(F.col("yyyymm").isNotNull()).select("yyyymm", "revenue")
    index = F.substring("yyyymm", 1, 4).cast("int") * 12 + F.substring("yyyymm", 5, 2).cast("int") - 1 - offset
    prev = F.format_string("%04d%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))
    current = monthly.withColumn("prev_yyyymm", prev)
    earlier = monthly.select(F.col("yyyymm").alias("prev_yyyymm"), F.col("revenue").alias("prev_revenue"))
    change = F.col("revenue") - F.col("prev_revenue")
    return current.join(earlier, "prev_yyyymm", "left").select(
        "yyyymm",
        "revenue",
        "prev_yyyymm",
        "prev_revenue",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("prev_revenue").cast("double")).alias("pct_change"),
    )


def average_ticket(star: Star, grain: str = "month") -> DataFrame:
    """Revenue divided by the number of orders (not lines) per period.  An
    order with lines in two periods counts in both."""
    by = PERIOD_COLUMNS[grain][:1]
    per_order = star.fact.groupBy("DateKey", "SalesOrderNumber").agg(F.sum("SalesAmount").alias("revenue"))
    linked = per_order.join(date_lookup(star).select("DateKey", *by), "DateKey", "left") if grain != "day" else per_order
    return linked.groupBy(*by).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), _orders()
    ).withColumn(
        "avg_ticket", F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double"))
    )


# Customers -----------------------------------------------------------------------------


def sales_by_customer(star: Star) -> DataFrame:
    """Lines, orders, volume and revenue per customer with its name and
    e-mail.  A NULL customer key is one row."""
    per = star.fact.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        _orders(),
        F.sum("Quantity").cast("long").alias("volume"),
        F.sum("SalesAmount").cast(REVENUE).alias("revenue"),
    )
    named = per.join(customer_lookup(star).select("CustomerID", "CustomerName", "Email"), "CustomerID", "left")
    return named.select("CustomerID", "CustomerName", "Email", "lines", "orders", "volume", "revenue")


def customer_month_sales(star: Star, customer_name: str, email: str, yyyymm: str) -> DataFrame:
    """One customer's sales in one month: always exactly one row.

    The customer's rows and the month's dates are small selections, joined
    to the fact as semi joins.  The member's key is carried through a union
    so that a month without sales still reports it.
    """
    member = star.customer.filter((F.col("CustomerName") == customer_name) & (F.col("Email") == email))
    member_ids = member.select("CustomerID").filter(F.col("CustomerID").isNotNull())
    month_keys = star.date.filter(F.col("yyyymm") == yyyymm).select("DateKey").filter(F.col("DateKey").isNotNull())
    sales = (
        star.fact.join(member_ids.distinct(), "CustomerID", "left_semi")
        .join(month_keys.distinct(), "DateKey", "left_semi")
        .select(
            F.lit(None).cast("long").alias("member_id"),
            "SalesOrderNumber",
            "Quantity",
            "SalesAmount",
            F.lit(1).alias("is_sale"),
        )
    )
    members = member_ids.select(
        F.col("CustomerID").alias("member_id"),
        F.lit(None).cast("string").alias("SalesOrderNumber"),
        F.lit(None).cast("int").alias("Quantity"),
        F.lit(None).cast(sales.schema["SalesAmount"].dataType).alias("SalesAmount"),
        F.lit(0).alias("is_sale"),
    )
    return sales.unionByName(members).agg(
        F.min("member_id").alias("CustomerID"),
        F.lit(yyyymm).alias("yyyymm"),
        F.coalesce(F.sum("is_sale"), F.lit(0)).cast("long").alias("lines"),
        _orders(),
        F.sum("Quantity").cast("long").alias("volume"),
        F.sum("SalesAmount").cast(REVENUE).alias("revenue"),
    )


def purchase_frequency(star: Star) -> DataFrame:
    """Orders, lines and first and last order date per known customer."""
    return (
        star.fact.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            _orders(),
            F.count(F.lit(1)).alias("lines"),
            F.min("OrderDate").alias("first_order_date"),
            F.max("OrderDate").alias("last_order_date"),
        )
    )


def customer_top_products(star: Star, k: int = 3) -> DataFrame:
    """Each customer's ``k`` most bought products by volume (ties by
    ProductID); the window sees one row per customer and product."""
    volumes = (
        star.fact.filter(F.col("CustomerID").isNotNull() & F.col("ProductID").isNotNull())
        .groupBy("CustomerID", "ProductID")
        .agg(F.sum("Quantity").cast("long").alias("volume"))
    )
    order = Window.partitionBy("CustomerID").orderBy(F.col("volume").desc_nulls_last(), F.col("ProductID").asc())
    ranked = volumes.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("CustomerID", "rank", "ProductID", "volume")


# Products ------------------------------------------------------------------------------


def sales_by_product(star: Star) -> DataFrame:
    """Lines, volume and revenue per product with its item attributes."""
    per = _partial_sums(star.fact, ["ProductID"])
    named = per.join(product_lookup(star), "ProductID", "left")
    return named.select(
        "ProductID",
        *PRODUCT_ATTRIBUTES,
        F.col("lines").cast("long").alias("lines"),
        F.col("volume").cast("long").alias("volume"),
        F.col("revenue").cast(REVENUE).alias("revenue"),
    )


def best_sellers(star: Star, k: int = 10, measure: str = "volume") -> DataFrame:
    """The top ``k`` products by ``volume`` or ``revenue`` (ties by ProductID)."""
    per = (
        star.fact.filter(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(F.sum("Quantity").cast("long").alias("volume"), F.sum("SalesAmount").cast(REVENUE).alias("revenue"))
    )
    order = [F.col(measure).desc_nulls_last(), F.col("ProductID").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    named = ranked.join(product_lookup(star).select("ProductID", "Item"), "ProductID", "left")
    return named.select("rank", "ProductID", "Item", "volume", "revenue")


def products_bought_together(star: Star) -> DataFrame:
    """Every pair of products that share an order, the lower ProductID first.

    ``orders`` hold both products, ``orders_a`` and ``orders_b`` each of them;
    ``lift`` is how many times more often they meet than products bought
    independently of each other would.  The baskets are stored before they are
    joined to themselves, so that adaptive execution can split a large one.
    """
    baskets = materialize(star.fact.select("SalesOrderNumber", "ProductID").dropna().distinct(), "baskets")
    total = baskets.select("SalesOrderNumber").distinct().count()
    a, b = (baskets.select("SalesOrderNumber", F.col("ProductID").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "SalesOrderNumber").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    held = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("held"))
    for side in "ab":
        pairs = pairs.join(held.select(F.col("ProductID").alias(f"product_{side}"), F.col("held").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders").cast("double") * F.lit(total) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def sales_by_size(star: Star) -> DataFrame:
    """Lines, volume and revenue per ``ItemSize``; sales of products without
    a size or without a linked product form the NULL row."""
    per = _partial_sums(star.fact, ["ProductID"])
    sized = per.join(product_lookup(star).select("ProductID", "ItemSize"), "ProductID", "left")
    return sized.groupBy("ItemSize").agg(*_final_sums())


def product_period_sales(star: Star, grain: str = "month") -> DataFrame:
    """Each product's revenue and volume per period with its revenue rank
    within the period (ties by ProductID)."""
    by = PERIOD_COLUMNS[grain][:1]
    per = _partial_sums(star.fact.filter(F.col("ProductID").isNotNull()), ["DateKey", "ProductID"])
    linked = per.join(date_lookup(star).select("DateKey", *by), "DateKey", "inner") if grain != "day" else per.filter(F.col("DateKey").isNotNull())
    sums = linked.groupBy(*by, "ProductID").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("volume").cast("long").alias("volume")
    )
    ranked = rank_within(sums, by, [F.col("revenue").desc_nulls_last(), F.col("ProductID").asc()])
    return ranked.select(*by, "ProductID", "revenue", "volume", F.col("rank").cast("int"))


# Audit ---------------------------------------------------------------------------------


def flagged_orders(silver: DataFrame) -> DataFrame:
    """Flagged Silver lines per month: lines, orders and revenue."""
    flagged = silver.filter(F.col("IsFlagged"))
    return flagged.groupBy(year_month(F.col("OrderDate")).alias("yyyymm")).agg(
        F.count(F.lit(1)).alias("lines"),
        _orders(),
        F.sum(sales_amount(F.col("Quantity"), F.col("UnitPrice"), F.col("Tax"))).cast(REVENUE).alias("revenue"),
    )


# Semantic-model summary -------------------------------------------------------------------

_DIMENSION_OF = {
    **{c: "customer" for c in CUSTOMER_ATTRIBUTES},
    **{c: "product" for c in PRODUCT_ATTRIBUTES},
    **{c: "date" for c in DATE_ATTRIBUTES},
}
_FOREIGN_KEY = {"customer": "CustomerID", "product": "ProductID", "date": "DateKey"}
_SUM_TYPES = {"Quantity": "long", "SalesOrderLineNumber": "long", "Tax": TAX_TOTAL, "UnitPrice": TAX_TOTAL, "SalesAmount": REVENUE}


def summarize(star: Star, by: Sequence[str], measures: Sequence[str] = DEFAULT_MEASURES, where: str | None = None) -> DataFrame:
    """Sum the fact's summable measures by any dimension attributes, keeping
    only rows that satisfy the SQL condition ``where``.

    When the grouping and the condition use only dimension attributes and
    fact keys, the fact is first summed per foreign key of the dimensions
    involved, so the joins and the filter see one row per key combination.
    A condition on other fact columns is applied to each sale instead.
    """
    unknown = [m for m in measures if m not in SUMMABLE_MEASURES]
    if unknown:
        raise ValueError(f"not summable: {unknown}")
    referenced = set(by) | (set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", where)) if where else set())
    dims = sorted({_DIMENSION_OF[c] for c in referenced if c in _DIMENSION_OF})
    fks = [_FOREIGN_KEY[d] for d in dims]
    fact_columns = set(star.fact.columns)
    row_filter = where is not None and any(c in fact_columns and c not in fks for c in referenced - set(by))
    fact_by = [c for c in by if c not in _DIMENSION_OF]
    if row_filter:
        base = star.fact
    else:
        base = star.fact.groupBy(*fks, *fact_by).agg(*[F.sum(m).alias(m) for m in measures])
    lookups = {"customer": customer_lookup, "product": product_lookup, "date": date_lookup}
    for d in dims:
        base = base.join(lookups[d](star), _FOREIGN_KEY[d], "left")
    if where:
        base = base.filter(F.expr(where))
    return base.groupBy(*by).agg(*[F.sum(m).cast(_SUM_TYPES[m]).alias(m) for m in measures])
