"""Column layouts of every stored table.

Columns are always resolved by name; these lists give the order in which the
tables are written and returned.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of an order-line CSV file, in file order.  Files bind
# columns by position, so this order is part of the input format.
ORDER_FIELDS = [
    "SalesOrderNumber",
    "SalesOrderLineNumber",
    "OrderDate",
    "CustomerName",
    "Email",
    "Item",
    "Quantity",
    "UnitPrice",
    "Tax",
]

# Business key of an order line (Silver and the sales fact).
ORDER_KEY = ["SalesOrderNumber", "SalesOrderLineNumber"]

# Names of the stored star.
DATE_TABLE = "dimdate_gold"
CUSTOMER_TABLE = "dimcustomer_gold"
PRODUCT_TABLE = "dimproduct_gold"
FACT_TABLE = "factsales_gold"

MONEY = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(18, 2)

# Typed order line, as parsed from text.
ORDER_TYPES = {
    "SalesOrderNumber": T.StringType(),
    "SalesOrderLineNumber": T.IntegerType(),
    "OrderDate": T.DateType(),
    "CustomerName": T.StringType(),
    "Email": T.StringType(),
    "Item": T.StringType(),
    "Quantity": T.IntegerType(),
    "UnitPrice": MONEY,
    "Tax": MONEY,
}

# Bronze order lines as stored: one row per data line of a landed file,
# every field still text.
BRONZE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in ORDER_FIELDS]
)

SILVER_COLUMNS = ORDER_FIELDS + ["FileName", "IsFlagged", "CreatedTS", "ModifiedTS"]

SILVER = T.StructType(
    [T.StructField(name, ORDER_TYPES[name]) for name in ORDER_FIELDS]
    + [
        T.StructField("FileName", T.StringType()),
        T.StructField("IsFlagged", T.BooleanType()),
        T.StructField("CreatedTS", T.TimestampType()),
        T.StructField("ModifiedTS", T.TimestampType()),
    ]
)

# Date dimension; DateKey comes last because older tables gained it later.
DIM_DATE_COLUMNS = ["OrderDate", "Day", "Month", "Year", "mmmyyyy", "yyyymm", "DateKey"]
DIM_CUSTOMER_COLUMNS = ["CustomerName", "Email", "First", "Last", "CustomerID"]
DIM_PRODUCT_COLUMNS = ["Item", "ItemName", "ItemSize", "ProductID"]
FACT_COLUMNS = [
    "SalesOrderNumber",
    "SalesOrderLineNumber",
    "CustomerID",
    "ProductID",
    "OrderDate",
    "DateKey",
    "Quantity",
    "UnitPrice",
    "Tax",
    "SalesAmount",
]

CUSTOMER_KEY = ["CustomerName", "Email"]
PRODUCT_KEY = ["Item"]

# Sale measures that may be summed (semantic model default aggregation).
SUMMABLE_MEASURES = ["Quantity", "UnitPrice", "Tax", "SalesAmount", "SalesOrderLineNumber"]
DEFAULT_MEASURES = ["Quantity", "Tax", "SalesAmount"]

AUDIT = T.StructType(
    [
        T.StructField("execution_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("files_loaded", T.LongType()),
    ]
)
