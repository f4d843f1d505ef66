"""The star: the fact and its three relationships.

Sales -> Customer on ``CustomerID``, Sales -> Product on ``ProductID`` and
Sales -> Date on ``DateKey``.  All are left joins, so totals survive a NULL
or dangling key, and each dimension is made unique on its key first so a
repeated dimension row can never repeat a sale.  An unused left join is not
removed by the optimizer, so callers join only the dimensions they read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import splittable, unique_on
from ledgerline.schemas import CUSTOMER_TABLE, DATE_TABLE, FACT_COLUMNS, FACT_TABLE, PRODUCT_TABLE
from ledgerline.sources.tables import TableStore

CUSTOMER_ATTRIBUTES = ["CustomerName", "Email", "First", "Last"]
PRODUCT_ATTRIBUTES = ["Item", "ItemName", "ItemSize"]
DATE_ATTRIBUTES = ["Day", "Month", "Year", "mmmyyyy", "yyyymm"]

# Properties of the Sales entity in the business vocabulary; DateKey is not
# one of them (the date link goes through OrderDate).
SALES_ENTITY = [
    "SalesOrderNumber",
    "SalesOrderLineNumber",
    "CustomerID",
    "ProductID",
    "OrderDate",
    "Quantity",
    "UnitPrice",
    "Tax",
    "SalesAmount",
]
ENTITY_PROPERTIES = {
    "sales": SALES_ENTITY,
    "customer": ["CustomerID", *CUSTOMER_ATTRIBUTES],
    "product": ["ProductID", *PRODUCT_ATTRIBUTES],
    "date": ["DateKey", "OrderDate", *DATE_ATTRIBUTES],
}


@dataclass(frozen=True)
class Star:
    """A fact and its dimensions; one that a question does not read may be ``None``."""

    fact: DataFrame
    customer: DataFrame | None
    product: DataFrame | None
    date: DataFrame | None


def customer_lookup(star: Star) -> DataFrame:
    return unique_on(star.customer.select("CustomerID", *CUSTOMER_ATTRIBUTES), "CustomerID")


def product_lookup(star: Star) -> DataFrame:
    return unique_on(star.product.select("ProductID", *PRODUCT_ATTRIBUTES), "ProductID")


def date_lookup(star: Star) -> DataFrame:
    """One row per DateKey: at most one per calendar day, so it is always
    small enough to broadcast."""
    return F.broadcast(unique_on(star.date.select("DateKey", *DATE_ATTRIBUTES), "DateKey"))


def placed_by(star: Star, df: DataFrame | None = None) -> DataFrame:
    """Sales -> Customer."""
    return (star.fact if df is None else df).join(splittable(customer_lookup(star)), "CustomerID", "left")


def includes_product(star: Star, df: DataFrame | None = None) -> DataFrame:
    """Sales -> Product."""
    return (star.fact if df is None else df).join(splittable(product_lookup(star)), "ProductID", "left")


def occurred_on(star: Star, df: DataFrame | None = None) -> DataFrame:
    """Sales -> Date (the fact keeps its own OrderDate)."""
    return (star.fact if df is None else df).join(date_lookup(star), "DateKey", "left")


def star_wide_view(star: Star) -> DataFrame:
    """One row per sale with its customer, product and date attributes."""
    wide = occurred_on(star, includes_product(star, placed_by(star)))
    return wide.select(*FACT_COLUMNS, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, *DATE_ATTRIBUTES)


def entity_view(star: Star, entity: str = "sales") -> DataFrame:
    """A Gold table projected to an entity's bound properties."""
    table = star.fact if entity == "sales" else getattr(star, entity)
    return table.select(*ENTITY_PROPERTIES[entity])


ENTITY_TABLES = {"sales": FACT_TABLE, "customer": CUSTOMER_TABLE, "product": PRODUCT_TABLE, "date": DATE_TABLE}


def publish_entities(store: TableStore) -> dict[str, str]:
    """Register a catalog view for each entity whose table is stored, named for the entity.

    ``SELECT * FROM <database>.Customer`` gives exactly the bound properties,
    always of the table's current version.  Returns entity -> view."""
    views = {}
    for entity, table in ENTITY_TABLES.items():
        if store.exists(table):
            views[entity] = store.qualified(entity.capitalize())
            columns = ", ".join(f"`{c}`" for c in ENTITY_PROPERTIES[entity])
            store.spark.sql(f"CREATE OR REPLACE VIEW {views[entity]} AS SELECT {columns} FROM {store.qualified(table)}")
    return views


def master_entities(star: Star) -> DataFrame:
    """Every customer, product and date as one row: ``entity``, ``id`` and the
    entity's properties; those of the other entities are NULL."""
    keys = {"customer": "CustomerID", "product": "ProductID", "date": "DateKey"}
    parts = [
        entity_view(star, name).withColumnRenamed(key, "id").withColumns({"entity": F.lit(name.capitalize()), "id": F.col("id").cast("long")})
        for name, key in keys.items()
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.select("entity", "id", *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES, "OrderDate", *DATE_ATTRIBUTES)
