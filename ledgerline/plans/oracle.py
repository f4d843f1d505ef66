"""DuckDB SQL stating what each job returns, over the input tables
registered as views under their own names.

The statements are an independent second implementation used by the test
suite: they follow the same rules with window functions and correlated
subqueries instead of the Spark plans of the library.
"""

from __future__ import annotations

# Money, dates and the audit cutoff used by the jobs.
RUN_TS = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
NEXT_RUN_TS = "TIMESTAMPTZ '2024-01-02 00:00:00+00'"
CUTOFF = "DATE '2019-08-01'"

INT_TEXT = r"[+-]?[0-9]+"
DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
DECIMAL_TEXT = r"[+-]?[0-9]+(\.[0-9]{1,4})?"

# Typed Bronze lines: '' is NULL; a field parses only in its exact form.
TYPED_LINES = f"""
typed_lines AS (
  SELECT file_name, line_no, landed_at,
    NULLIF(SalesOrderNumber, '') AS SalesOrderNumber,
    CASE WHEN regexp_full_match(SalesOrderLineNumber, '{INT_TEXT}') THEN TRY_CAST(SalesOrderLineNumber AS INTEGER) END AS SalesOrderLineNumber,
    CASE WHEN regexp_full_match(OrderDate, '{DATE_TEXT}') THEN TRY_CAST(OrderDate AS DATE) END AS OrderDate,
    NULLIF(CustomerName, '') AS CustomerName,
    NULLIF(Email, '') AS Email,
    NULLIF(Item, '') AS Item,
    CASE WHEN regexp_full_match(Quantity, '{INT_TEXT}') THEN TRY_CAST(Quantity AS INTEGER) END AS Quantity,
    CASE WHEN regexp_full_match(UnitPrice, '{DECIMAL_TEXT}') THEN TRY_CAST(UnitPrice AS DECIMAL(18,4)) END AS UnitPrice,
    CASE WHEN regexp_full_match(Tax, '{DECIMAL_TEXT}') THEN TRY_CAST(Tax AS DECIMAL(18,4)) END AS Tax
  FROM order_lines
)"""

CLEAN_NAME = "COALESCE(NULLIF(trim({c}, ' '), ''), 'Unknown')"
CLEAN_EMAIL = "COALESCE(lower(trim({c}, ' ')), 'unknown@unknown.com')"

WINNER = (
    "FileName DESC NULLS LAST, OrderDate DESC NULLS LAST, CustomerName DESC NULLS LAST, Email DESC NULLS LAST, "
    "Item DESC NULLS LAST, Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST, Tax DESC NULLS LAST"
)
SILVER_COLS = (
    "SalesOrderNumber, SalesOrderLineNumber, OrderDate, CustomerName, Email, Item, Quantity, UnitPrice, Tax, "
    "FileName, IsFlagged, CreatedTS, ModifiedTS"
)


def silver_rows_cte(stamp: str = RUN_TS, source: str = "typed_lines", name: str = "silver_rows") -> str:
    return f"""
{name} AS (
  SELECT SalesOrderNumber, SalesOrderLineNumber, OrderDate,
    {CLEAN_NAME.format(c="CustomerName")} AS CustomerName,
    {CLEAN_EMAIL.format(c="Email")} AS Email,
    Item, Quantity, UnitPrice, Tax, file_name AS FileName,
    COALESCE(OrderDate < {CUTOFF}, false) AS IsFlagged,
    {stamp} AS CreatedTS, {stamp} AS ModifiedTS, landed_at
  FROM {source}
)"""


def silver_cte(stamp: str = RUN_TS, source: str = "typed_lines", name: str = "silver") -> str:
    return silver_rows_cte(stamp, source, f"{name}_rows") + f""",
{name} AS (
  SELECT {SILVER_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY {WINNER}) AS rn
    FROM {name}_rows
  ) WHERE rn = 1
)"""


MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def date_attrs(c: str) -> str:
    return (
        f"day({c}) AS Day, month({c}) AS Month, year({c}) AS Year, "
        f"printf('%s-%04d', list_extract({MONTHS}, month({c})), year({c})) AS mmmyyyy, "
        f"printf('%04d%02d', year({c}), month({c})) AS yyyymm, "
        f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER) AS DateKey"
    )


def gold_ctes(prior_date: str = "prior_dimdate", prior_customer: str = "prior_dimcustomer", prior_product: str = "prior_dimproduct", silver: str = "silver", p: str = "") -> str:
    return f"""
{p}src_dates AS (
  SELECT OrderDate, {date_attrs("OrderDate")} FROM (SELECT DISTINCT OrderDate FROM {silver} WHERE OrderDate IS NOT NULL)
),
{p}dimdate AS (
  SELECT s.OrderDate, s.Day, s.Month, s.Year, s.mmmyyyy, s.yyyymm, s.DateKey
    FROM {prior_date} p JOIN {p}src_dates s ON p.OrderDate = s.OrderDate
  UNION ALL
  SELECT p.OrderDate, p.Day, p.Month, p.Year, p.mmmyyyy, p.yyyymm, CAST(NULL AS INTEGER)
    FROM {prior_date} p WHERE p.OrderDate IS NULL OR p.OrderDate NOT IN (SELECT OrderDate FROM {p}src_dates)
  UNION ALL
  SELECT OrderDate, Day, Month, Year, mmmyyyy, yyyymm, DateKey FROM {p}src_dates
    WHERE OrderDate NOT IN (SELECT OrderDate FROM {prior_date} WHERE OrderDate IS NOT NULL)
),
{p}new_customers AS (
  SELECT DISTINCT CustomerName, Email FROM {silver} s
  WHERE NOT EXISTS (SELECT 1 FROM {prior_customer} p WHERE p.CustomerName = s.CustomerName AND p.Email = s.Email)
),
{p}dimcustomer AS (
  SELECT CustomerName, Email, First, Last, CustomerID FROM {prior_customer}
  UNION ALL
  SELECT CustomerName, Email, string_split(CustomerName, ' ')[1], string_split(CustomerName, ' ')[2],
    CAST((SELECT COALESCE(MAX(CustomerID), 0) FROM {prior_customer}) + row_number() OVER (ORDER BY CustomerName, Email) AS BIGINT)
  FROM {p}new_customers
),
{p}new_products AS (
  SELECT DISTINCT Item FROM {silver} s
  WHERE Item IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {prior_product} p WHERE p.Item = s.Item)
),
{p}dimproduct AS (
  SELECT Item, ItemName, ItemSize, ProductID FROM {prior_product}
  UNION ALL
  SELECT Item, trim(string_split(Item, ',')[1], ' '), trim(string_split(Item, ',')[2], ' '),
    CAST((SELECT COALESCE(MAX(ProductID), 0) FROM {prior_product}) + row_number() OVER (ORDER BY Item) AS BIGINT)
  FROM {p}new_products
),
{p}fact AS (
  SELECT s.SalesOrderNumber, s.SalesOrderLineNumber, c.CustomerID, p.ProductID, d.OrderDate, d.DateKey,
    s.Quantity, s.UnitPrice, s.Tax,
    TRY_CAST(round(s.Quantity * s.UnitPrice + s.Tax, 2) AS DECIMAL(18,2)) AS SalesAmount
  FROM {silver} s
  LEFT JOIN (SELECT CustomerName, Email, MIN(CustomerID) AS CustomerID FROM {p}dimcustomer GROUP BY CustomerName, Email) c
    ON c.CustomerName = s.CustomerName AND c.Email = s.Email
  LEFT JOIN (SELECT Item, MIN(ProductID) AS ProductID FROM {p}dimproduct WHERE Item IS NOT NULL GROUP BY Item) p ON p.Item = s.Item
  LEFT JOIN (SELECT OrderDate, MAX(DateKey) AS DateKey FROM {p}dimdate WHERE OrderDate IS NOT NULL GROUP BY OrderDate) d
    ON d.OrderDate = s.OrderDate
),
{p}cust_by_id AS (
  SELECT DISTINCT ON (CustomerID) CustomerID, CustomerName, Email, First, Last FROM {p}dimcustomer
  WHERE CustomerID IS NOT NULL ORDER BY CustomerID, CustomerName DESC NULLS LAST, Email DESC NULLS LAST
),
{p}prod_by_id AS (
  SELECT DISTINCT ON (ProductID) ProductID, Item, ItemName, ItemSize FROM {p}dimproduct
  WHERE ProductID IS NOT NULL ORDER BY ProductID, Item DESC NULLS LAST
),
{p}date_by_key AS (
  SELECT DISTINCT ON (DateKey) DateKey, Day, Month, Year, mmmyyyy, yyyymm FROM {p}dimdate
  WHERE DateKey IS NOT NULL ORDER BY DateKey, Day DESC NULLS LAST
),
{p}wide AS (
  SELECT f.*, c.CustomerName, c.Email, c.First, c.Last, p.Item, p.ItemName, p.ItemSize,
    d.Day, d.Month, d.Year, d.mmmyyyy, d.yyyymm
  FROM {p}fact f
  LEFT JOIN {p}cust_by_id c ON c.CustomerID = f.CustomerID
  LEFT JOIN {p}prod_by_id p ON p.ProductID = f.ProductID
  LEFT JOIN {p}date_by_key d ON d.DateKey = f.DateKey
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


SILVER_BASE = with_ctes(TYPED_LINES, silver_cte())
STAR_BASE = with_ctes(TYPED_LINES, silver_cte(), gold_ctes())

REVENUE = "CAST(SUM(SalesAmount) AS DECIMAL(28,2))"
VOLUME = "CAST(SUM(Quantity) AS BIGINT)"
LINES = "CAST(COUNT(*) AS BIGINT)"
ORDERS = "CAST(COUNT(DISTINCT SalesOrderNumber) AS BIGINT)"

FACT_COLS = "SalesOrderNumber, SalesOrderLineNumber, CustomerID, ProductID, OrderDate, DateKey, Quantity, UnitPrice, Tax, SalesAmount"

PARSE_ORDER_LINES = with_ctes(TYPED_LINES) + " SELECT * FROM typed_lines"
FLAG_EARLY_ORDERS = with_ctes(TYPED_LINES) + f" SELECT file_name, line_no, OrderDate, COALESCE(OrderDate < {CUTOFF}, false) AS IsFlagged FROM typed_lines"
CLEAN_CUSTOMER_FIELDS = (
    "SELECT raw_name, raw_email, "
    + CLEAN_NAME.format(c="raw_name") + " AS CustomerName, "
    + CLEAN_EMAIL.format(c="raw_email") + " AS Email "
    "FROM (SELECT DISTINCT NULLIF(CustomerName, '') AS raw_name, NULLIF(Email, '') AS raw_email FROM order_lines)"
)
SPLIT_CUSTOMER_NAME = SILVER_BASE + (
    " SELECT CustomerName, string_split(CustomerName, ' ')[1] AS First, string_split(CustomerName, ' ')[2] AS Last"
    " FROM (SELECT DISTINCT CustomerName FROM silver)"
)
SPLIT_ITEM = with_ctes(TYPED_LINES) + (
    " SELECT Item, trim(string_split(Item, ',')[1], ' ') AS ItemName, trim(string_split(Item, ',')[2], ' ') AS ItemSize"
    " FROM (SELECT DISTINCT Item FROM typed_lines WHERE Item IS NOT NULL)"
)
DATE_ATTRIBUTES = with_ctes(TYPED_LINES) + (
    f" SELECT OrderDate, DateKey, Day, Month, Year, mmmyyyy, yyyymm FROM (SELECT OrderDate, {date_attrs('OrderDate')} FROM (SELECT DISTINCT OrderDate FROM typed_lines WHERE OrderDate IS NOT NULL))"
)
_BAD = " OR ".join(
    f"(NULLIF(o.{c}, '') IS NOT NULL AND t.{c} IS NULL)"
    for c in ["SalesOrderLineNumber", "OrderDate", "Quantity", "UnitPrice", "Tax"]
)
MALFORMED_ORDER_ROWS = with_ctes(TYPED_LINES) + (
    " SELECT o.file_name, CAST(COUNT(*) AS BIGINT) AS rows,"
    f" CAST(COUNT(*) FILTER (WHERE {_BAD}) AS BIGINT) AS bad_rows,"
    " CAST(COUNT(*) FILTER (WHERE t.SalesOrderNumber IS NULL OR t.SalesOrderLineNumber IS NULL) AS BIGINT) AS null_key_rows"
    " FROM order_lines o JOIN typed_lines t ON t.file_name = o.file_name AND t.line_no = o.line_no"
    " GROUP BY o.file_name"
)
QUARANTINE_ORDER_LINES = with_ctes(TYPED_LINES) + " UNION ALL ".join(
    [
        f" SELECT file_name, line_no, '{c}' AS column_name, 'missing' AS problem, NULL AS value FROM order_lines WHERE COALESCE({c}, '') = ''"
        for c in ("SalesOrderNumber", "SalesOrderLineNumber")
    ]
    + [
        f" SELECT o.file_name, o.line_no, '{c}', 'unreadable', o.{c} FROM order_lines o JOIN typed_lines t ON t.file_name = o.file_name AND t.line_no = o.line_no"
        f" WHERE o.{c} <> '' AND t.{c} IS NULL"
        for c in ("SalesOrderLineNumber", "OrderDate", "Quantity", "UnitPrice", "Tax")
    ]
)
SILVER_FIRST_LOAD = SILVER_BASE + f" SELECT {SILVER_COLS} FROM silver"
_MERGED_WITH_PRIOR = f"""
SELECT t.SalesOrderNumber, t.SalesOrderLineNumber,
  CASE WHEN s.hit THEN s.OrderDate ELSE t.OrderDate END AS OrderDate,
  CASE WHEN s.hit THEN s.CustomerName ELSE t.CustomerName END AS CustomerName,
  CASE WHEN s.hit THEN s.Email ELSE t.Email END AS Email,
  CASE WHEN s.hit THEN s.Item ELSE t.Item END AS Item,
  CASE WHEN s.hit THEN s.Quantity ELSE t.Quantity END AS Quantity,
  CASE WHEN s.hit THEN s.UnitPrice ELSE t.UnitPrice END AS UnitPrice,
  CASE WHEN s.hit THEN s.Tax ELSE t.Tax END AS Tax,
  CASE WHEN s.hit THEN s.FileName ELSE t.FileName END AS FileName,
  CASE WHEN s.hit THEN s.IsFlagged ELSE t.IsFlagged END AS IsFlagged,
  t.CreatedTS,
  CASE WHEN s.hit THEN s.ModifiedTS ELSE t.ModifiedTS END AS ModifiedTS
FROM prior_silver_orders t
LEFT JOIN (SELECT *, true AS hit FROM silver) s
  ON t.SalesOrderNumber IS NOT DISTINCT FROM s.SalesOrderNumber AND t.SalesOrderLineNumber IS NOT DISTINCT FROM s.SalesOrderLineNumber
UNION ALL
SELECT {SILVER_COLS} FROM silver s WHERE NOT EXISTS (
  SELECT 1 FROM prior_silver_orders t
  WHERE t.SalesOrderNumber IS NOT DISTINCT FROM s.SalesOrderNumber AND t.SalesOrderLineNumber IS NOT DISTINCT FROM s.SalesOrderLineNumber)
"""
# Files cut at every line feed; a field may be quoted, and a quote that is never closed reaches to the line's end.
_CSV_FIELD = """,("([^"]|"")*("[^,]*)?|[^,]*)"""
_CSV_LINES = f"""
file_lines AS (
  SELECT file_name, has_header, unnest(string_split(decode(content), chr(10))) AS text, generate_subscripts(string_split(decode(content), chr(10)), 1) AS n
  FROM order_csv_files
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n) AS i
  FROM (SELECT file_name, has_header, n, CASE WHEN ends_with(text, chr(13)) THEN left(text, -1) ELSE text END AS text FROM file_lines)
  WHERE trim(text, ' ') <> ''
),
fields AS (
  SELECT file_name, n, list_transform(regexp_extract_all(',' || text, '{_CSV_FIELD}', 1), lambda f: CASE WHEN starts_with(f, '"') THEN
      replace(regexp_extract(f, '^"(([^"]|"")*)', 1), '""', '"') || substr(f, length(regexp_extract(f, '^"(([^"]|"")*)', 1)) + 3) ELSE f END) AS f
  FROM numbered WHERE i > 1 OR NOT has_header
),
csv_lines AS (
  SELECT file_name, n AS line_no, NULL AS landed_at, {", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(SILVER_COLS.split(", ")[:9]))} FROM fields
)"""
SILVER_FROM_CSV_FOLDER = with_ctes(_CSV_LINES, TYPED_LINES.replace("FROM order_lines", "FROM csv_lines"), silver_cte()) + f" SELECT {SILVER_COLS} FROM silver"
# Each batch's version of a key beside the version of the batch before.
_VERSION = "(OrderDate, CustomerName, Email, Item, Quantity, UnitPrice, Tax)"
LOAD_AUDIT_LOG = with_ctes(TYPED_LINES, silver_rows_cte("landed_at", name="batch_rows")) + f""",
versions AS (
  SELECT landed_at, SalesOrderNumber, SalesOrderLineNumber, row{_VERSION} AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber, landed_at ORDER BY {WINNER}) AS rn FROM batch_rows
  ) WHERE rn = 1
),
history AS (
  SELECT landed_at, version, lag(version) OVER w AS previous, row_number() OVER w AS n FROM versions
  WINDOW w AS (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY landed_at)
),
batches AS (
  SELECT landed_at, COUNT(*) AS batch_keys, COUNT(*) FILTER (WHERE n = 1) AS inserted, COUNT(*) FILTER (WHERE n > 1) AS updated,
    COUNT(*) FILTER (WHERE n > 1 AND version IS DISTINCT FROM previous) AS changed
  FROM history GROUP BY landed_at
)
SELECT landed_at, bronze_lines, batch_keys, inserted, updated, changed, CAST(SUM(inserted) OVER (ORDER BY landed_at) AS BIGINT) AS silver_rows
FROM batches JOIN (SELECT landed_at, COUNT(*) AS bronze_lines FROM order_lines GROUP BY landed_at) USING (landed_at)
"""
_BATCH_VERSIONS = with_ctes(TYPED_LINES, silver_rows_cte("landed_at", name="batch_rows")) + f""",
versions AS (
  SELECT * EXCLUDE (rn), row{_VERSION} AS version FROM (
    SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber, landed_at ORDER BY {WINNER}) AS rn FROM batch_rows
  ) WHERE rn = 1
)"""
ORDER_LINE_HISTORY = _BATCH_VERSIONS + """,
opened AS (
  SELECT * FROM (
    SELECT *, lag(version) OVER w AS previous, row_number() OVER w AS n FROM versions
    WINDOW w AS (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY landed_at)
  ) WHERE n = 1 OR version IS DISTINCT FROM previous
)
SELECT SalesOrderNumber, SalesOrderLineNumber, OrderDate, CustomerName, Email, Item, Quantity, UnitPrice, Tax, FileName, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY landed_at) AS valid_to
FROM opened
"""
# Silver as it stood after each month's closing batch, put together anew for every month.
REVENUE_RESTATEMENTS = _BATCH_VERSIONS + """,
amounts AS (
  SELECT SalesOrderNumber, SalesOrderLineNumber, landed_at, date_trunc('month', OrderDate) AS month,
    TRY_CAST(round(Quantity * UnitPrice + Tax, 2) AS DECIMAL(18,2)) AS amount,
    MIN(landed_at) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber) AS first_seen
  FROM versions
),
final AS (SELECT DISTINCT ON (SalesOrderNumber, SalesOrderLineNumber) * FROM amounts ORDER BY SalesOrderNumber, SalesOrderLineNumber, landed_at DESC),
months AS (
  SELECT month, (SELECT MIN(landed_at) FROM order_lines WHERE landed_at >= (month + INTERVAL 1 MONTH)::TIMESTAMPTZ) AS closed_at
  FROM (SELECT DISTINCT month FROM final WHERE month IS NOT NULL)
),
stood AS (
  SELECT DISTINCT ON (m.month, SalesOrderNumber, SalesOrderLineNumber) m.month AS reported_month, a.month, a.amount
  FROM months m JOIN amounts a ON a.landed_at <= m.closed_at
  ORDER BY m.month, SalesOrderNumber, SalesOrderLineNumber, a.landed_at DESC
),
sums AS (
  SELECT m.month, m.closed_at,
    COALESCE((SELECT SUM(amount) FROM stood t WHERE t.reported_month = m.month AND t.month = m.month), 0) AS reported,
    COALESCE((SELECT SUM(amount) FROM final f WHERE f.month = m.month AND f.first_seen > m.closed_at), 0) AS late,
    COALESCE((SELECT SUM(amount) FROM final f WHERE f.month = m.month), 0) AS current
  FROM months m
)
SELECT strftime(month, '%Y%m') AS yyyymm, closed_at, CAST(CASE WHEN closed_at IS NOT NULL THEN reported END AS DECIMAL(28,2)) AS reported,
  CAST(CASE WHEN closed_at IS NOT NULL THEN late END AS DECIMAL(28,2)) AS late,
  CAST(CASE WHEN closed_at IS NOT NULL THEN current - reported - late END AS DECIMAL(28,2)) AS corrected, CAST(current AS DECIMAL(28,2)) AS current
FROM sums
"""
REPAIR_STORED_SILVER = f"""
SELECT * EXCLUDE (rn, first_created) REPLACE (first_created AS CreatedTS) FROM (
  SELECT {SILVER_COLS}, MIN(CreatedTS) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber) AS first_created,
    row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY ModifiedTS DESC NULLS LAST, {WINNER}, IsFlagged DESC NULLS LAST) AS rn
  FROM prior_silver_orders
) WHERE rn = 1
"""
SILVER_MERGE_PRIOR = with_ctes(TYPED_LINES, silver_cte(NEXT_RUN_TS)) + _MERGED_WITH_PRIOR
INCREMENTAL_REFRESH_RUN = with_ctes(TYPED_LINES, silver_cte(NEXT_RUN_TS), f"merged AS ({_MERGED_WITH_PRIOR})", gold_ctes(silver="merged")) + f" SELECT {FACT_COLS} FROM fact"
SILVER_BATCH_REPLAY = with_ctes(TYPED_LINES, silver_rows_cte("landed_at", name="batch_rows")) + f"""
SELECT SalesOrderNumber, SalesOrderLineNumber, OrderDate, CustomerName, Email, Item, Quantity, UnitPrice, Tax,
  FileName, IsFlagged, first_seen AS CreatedTS, ModifiedTS
FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY landed_at DESC, {WINNER}) AS rn,
    MIN(landed_at) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber) AS first_seen
  FROM batch_rows
) WHERE rn = 1
"""
LINE_SALES_AMOUNT = SILVER_BASE + (
    " SELECT SalesOrderNumber, SalesOrderLineNumber,"
    " TRY_CAST(round(Quantity * UnitPrice + Tax, 2) AS DECIMAL(18,2)) AS SalesAmount FROM silver"
)
CONFLICTING_KEY_VERSIONS = with_ctes(TYPED_LINES, silver_rows_cte()) + """
SELECT SalesOrderNumber, SalesOrderLineNumber,
  CAST(COUNT(DISTINCT (OrderDate, CustomerName, Email, Item, Quantity, UnitPrice, Tax)) AS BIGINT) AS versions,
  CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT FileName) AS BIGINT) AS files, MAX(FileName) AS winning_file
FROM silver_rows GROUP BY SalesOrderNumber, SalesOrderLineNumber
HAVING COUNT(DISTINCT (OrderDate, CustomerName, Email, Item, Quantity, UnitPrice, Tax)) >= 2
"""
DEDUP_LOSS_BY_FILE = SILVER_BASE + """
SELECT r.file_name, r.rows, CAST(COALESCE(k.kept, 0) AS BIGINT) AS kept, CAST(r.rows - COALESCE(k.kept, 0) AS BIGINT) AS dropped
FROM (SELECT file_name, CAST(COUNT(*) AS BIGINT) AS rows FROM order_lines GROUP BY file_name) r
LEFT JOIN (SELECT FileName, COUNT(*) AS kept FROM silver GROUP BY FileName) k ON k.FileName = r.file_name
"""
DISTINCT_ORDER_DATES = SILVER_BASE + (
    " SELECT CAST(COUNT(DISTINCT OrderDate) + MAX(CASE WHEN OrderDate IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_dates,"
    " CAST(COUNT(*) FILTER (WHERE OrderDate IS NULL) AS BIGINT) AS null_dates FROM silver"
)
NULL_PROFILE = SILVER_BASE + " SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST(COUNT(*) AS BIGINT) AS rows FROM silver"
    for c in SILVER_COLS.split(", ")
) + ")"
DUPLICATE_KEYS = (
    "SELECT SalesOrderNumber, SalesOrderLineNumber, CAST(COUNT(*) AS BIGINT) AS occurrences"
    " FROM prior_silver_orders GROUP BY SalesOrderNumber, SalesOrderLineNumber HAVING COUNT(*) > 1"
)
LATEST_SILVER_ROWS = SILVER_BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY OrderDate DESC NULLS LAST, SalesOrderNumber ASC NULLS LAST, SalesOrderLineNumber ASC NULLS LAST) AS INTEGER) AS rank,
  {SILVER_COLS}
FROM silver ORDER BY OrderDate DESC NULLS LAST, SalesOrderNumber ASC NULLS LAST, SalesOrderLineNumber ASC NULLS LAST LIMIT 10
"""
FLAGGED_ORDERS = SILVER_BASE + f"""
SELECT printf('%04d%02d', year(OrderDate), month(OrderDate)) AS yyyymm, {LINES} AS lines, {ORDERS} AS orders,
  CAST(SUM(TRY_CAST(round(Quantity * UnitPrice + Tax, 2) AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
FROM silver WHERE IsFlagged GROUP BY 1
"""
FIRST_LOAD_CUSTOMER_KEYS = with_ctes(TYPED_LINES, silver_cte()) + """
SELECT CustomerName, Email, string_split(CustomerName, ' ')[1] AS First, string_split(CustomerName, ' ')[2] AS Last,
  CAST(row_number() OVER (ORDER BY CustomerName, Email) AS BIGINT) AS CustomerID
FROM (SELECT DISTINCT CustomerName, Email FROM silver)
"""
FIRST_LOAD_PRODUCT_KEYS = with_ctes(TYPED_LINES, silver_cte()) + """
SELECT Item, trim(string_split(Item, ',')[1], ' ') AS ItemName, trim(string_split(Item, ',')[2], ' ') AS ItemSize,
  CAST(row_number() OVER (ORDER BY Item) AS BIGINT) AS ProductID
FROM (SELECT DISTINCT Item FROM silver WHERE Item IS NOT NULL)
"""
NEW_CUSTOMER_MEMBERS = STAR_BASE + " SELECT CustomerName, Email FROM new_customers"
MAX_SURROGATE_KEYS = (
    "SELECT 'customer' AS dimension, CAST(COALESCE(MAX(CustomerID), 0) AS BIGINT) AS max_key FROM prior_dimcustomer"
    " UNION ALL SELECT 'product', CAST(COALESCE(MAX(ProductID), 0) AS BIGINT) FROM prior_dimproduct"
)
EVOLVE_DATE_DIMENSION_SCHEMA = "SELECT OrderDate, Day, Month, Year, mmmyyyy, yyyymm, CAST(NULL AS INTEGER) AS DateKey FROM prior_dimdate"
GOLD_DATE_DIMENSION = STAR_BASE + " SELECT OrderDate, Day, Month, Year, mmmyyyy, yyyymm, DateKey FROM dimdate"
GOLD_CUSTOMER_DIMENSION = STAR_BASE + " SELECT * FROM dimcustomer"
GOLD_PRODUCT_DIMENSION = STAR_BASE + " SELECT * FROM dimproduct"
GOLD_SALES_FACT = STAR_BASE + f" SELECT {FACT_COLS} FROM fact"
CUSTOMER_IDENTITY_SPLITS = STAR_BASE + """
SELECT Email, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(DISTINCT CustomerName) AS BIGINT) AS names,
  MIN(CustomerID) AS lowest_id, MAX(CustomerID) AS highest_id
FROM dimcustomer GROUP BY Email HAVING COUNT(*) >= 2
"""
DATE_KEY_UNIQUE = STAR_BASE + """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(DISTINCT DateKey) + MAX(CASE WHEN DateKey IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
  COUNT(*) = COUNT(DISTINCT DateKey) + MAX(CASE WHEN DateKey IS NULL THEN 1 ELSE 0 END) AS passed
FROM dimdate
"""
NULL_DATE_KEYS = STAR_BASE + """
SELECT f.SalesOrderNumber, f.SalesOrderLineNumber, s.OrderDate AS silver_order_date
FROM fact f JOIN silver s
  ON f.SalesOrderNumber IS NOT DISTINCT FROM s.SalesOrderNumber AND f.SalesOrderLineNumber IS NOT DISTINCT FROM s.SalesOrderLineNumber
WHERE f.DateKey IS NULL
"""
ORPHAN_KEYS = STAR_BASE + """
SELECT 'customer' AS relationship, CAST(COUNT(*) FILTER (WHERE CustomerID IS NULL) AS BIGINT) AS null_keys,
  CAST(COUNT(*) FILTER (WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM dimcustomer WHERE CustomerID IS NOT NULL)) AS BIGINT) AS unmatched,
  CAST(COUNT(*) AS BIGINT) AS fact_rows FROM fact
UNION ALL
SELECT 'product', CAST(COUNT(*) FILTER (WHERE ProductID IS NULL) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM dimproduct WHERE ProductID IS NOT NULL)) AS BIGINT),
  CAST(COUNT(*) AS BIGINT) FROM fact
UNION ALL
SELECT 'date', CAST(COUNT(*) FILTER (WHERE DateKey IS NULL) AS BIGINT),
  CAST(COUNT(*) FILTER (WHERE DateKey IS NOT NULL AND DateKey NOT IN (SELECT DateKey FROM dimdate WHERE DateKey IS NOT NULL)) AS BIGINT),
  CAST(COUNT(*) AS BIGINT) FROM fact
"""
LAYER_COUNTS = STAR_BASE + """
SELECT 'bronze_lines' AS measure, CAST((SELECT COUNT(*) FROM order_lines) AS BIGINT) AS value
UNION ALL SELECT 'silver_rows', (SELECT COUNT(*) FROM silver)
UNION ALL SELECT 'dedup_removed', (SELECT COUNT(*) FROM order_lines) - (SELECT COUNT(*) FROM silver)
UNION ALL SELECT 'dimdate_rows', (SELECT COUNT(*) FROM dimdate)
UNION ALL SELECT 'dimcustomer_rows', (SELECT COUNT(*) FROM dimcustomer)
UNION ALL SELECT 'dimproduct_rows', (SELECT COUNT(*) FROM dimproduct)
UNION ALL SELECT 'fact_rows', (SELECT COUNT(*) FROM fact)
"""
STAR_WIDE_VIEW = STAR_BASE + " SELECT * FROM wide"
SALES_ENTITY_ROWS = STAR_BASE + (
    " SELECT SalesOrderNumber, SalesOrderLineNumber, CustomerID, ProductID, OrderDate, Quantity, UnitPrice, Tax, SalesAmount FROM fact"
)
MASTER_ENTITY_ROWS = STAR_BASE + """
SELECT 'Customer' AS entity, CustomerID AS id, CustomerName, Email, First, Last, NULL AS Item, NULL AS ItemName, NULL AS ItemSize,
  NULL AS OrderDate, NULL AS Day, NULL AS Month, NULL AS Year, NULL AS mmmyyyy, NULL AS yyyymm FROM dimcustomer
UNION ALL SELECT 'Product', ProductID, NULL, NULL, NULL, NULL, Item, ItemName, ItemSize, NULL, NULL, NULL, NULL, NULL, NULL FROM dimproduct
UNION ALL SELECT 'Date', DateKey, NULL, NULL, NULL, NULL, NULL, NULL, NULL, OrderDate, Day, Month, Year, mmmyyyy, yyyymm FROM dimdate
"""
SALES_TOTALS = STAR_BASE + f" SELECT {REVENUE} AS revenue, {VOLUME} AS volume, CAST(SUM(Tax) AS DECIMAL(28,4)) AS tax, {LINES} AS lines, {ORDERS} AS orders FROM fact"
SALES_AVERAGES = STAR_BASE + (
    " SELECT CAST(SUM(SalesAmount) AS DOUBLE) / NULLIF(COUNT(SalesAmount), 0) AS avg_amount,"
    " CAST(SUM(Quantity) AS DOUBLE) / NULLIF(COUNT(Quantity), 0) AS avg_quantity FROM fact"
)
SALES_BY_DAY = STAR_BASE + f" SELECT DateKey, {LINES} AS lines, {VOLUME} AS volume, {REVENUE} AS revenue FROM fact GROUP BY DateKey"
SALES_BY_MONTH = STAR_BASE + f" SELECT yyyymm, mmmyyyy, {LINES} AS lines, {VOLUME} AS volume, {REVENUE} AS revenue FROM wide GROUP BY yyyymm, mmmyyyy"
SALES_BY_YEAR = STAR_BASE + f" SELECT Year, {LINES} AS lines, {VOLUME} AS volume, {REVENUE} AS revenue FROM wide GROUP BY Year"
SALES_BY_CUSTOMER = STAR_BASE + f"""
SELECT f.CustomerID, c.CustomerName, c.Email, f.lines, f.orders, f.volume, f.revenue
FROM (SELECT CustomerID, {LINES} AS lines, {ORDERS} AS orders, {VOLUME} AS volume, {REVENUE} AS revenue FROM fact GROUP BY CustomerID) f
LEFT JOIN cust_by_id c ON c.CustomerID = f.CustomerID
"""
SALES_BY_PRODUCT = STAR_BASE + f"""
SELECT f.ProductID, p.Item, p.ItemName, p.ItemSize, f.lines, f.volume, f.revenue
FROM (SELECT ProductID, {LINES} AS lines, {VOLUME} AS volume, {REVENUE} AS revenue FROM fact GROUP BY ProductID) f
LEFT JOIN prod_by_id p ON p.ProductID = f.ProductID
"""
CUSTOMER_MONTH_SALES = STAR_BASE + f"""
SELECT (SELECT MIN(CustomerID) FROM dimcustomer
        WHERE CustomerName = 'Distribuidora Horizonte Exemplo Ltda' AND Email = 'compras@horizonte-distrib.example') AS CustomerID,
  '202003' AS yyyymm, {LINES} AS lines, {ORDERS} AS orders, {VOLUME} AS volume, {REVENUE} AS revenue
FROM wide
WHERE CustomerID IN (SELECT CustomerID FROM dimcustomer
                     WHERE CustomerName = 'Distribuidora Horizonte Exemplo Ltda' AND Email = 'compras@horizonte-distrib.example')
  AND yyyymm = '202003'
"""
PURCHASE_FREQUENCY = STAR_BASE + f"""
SELECT CustomerID, {ORDERS} AS orders, {LINES} AS lines, MIN(OrderDate) AS first_order_date, MAX(OrderDate) AS last_order_date
FROM fact WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""
AVERAGE_TICKET = STAR_BASE + f"""
SELECT yyyymm, {REVENUE} AS revenue, {ORDERS} AS orders,
  CAST(SUM(SalesAmount) AS DOUBLE) / NULLIF(COUNT(DISTINCT SalesOrderNumber), 0) AS avg_ticket
FROM wide GROUP BY yyyymm
"""
CUSTOMER_TOP_PRODUCTS = STAR_BASE + """
SELECT CustomerID, rank, ProductID, volume FROM (
  SELECT CustomerID, ProductID, volume,
    CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY volume DESC NULLS LAST, ProductID) AS INTEGER) AS rank
  FROM (SELECT CustomerID, ProductID, CAST(SUM(Quantity) AS BIGINT) AS volume FROM fact
        WHERE CustomerID IS NOT NULL AND ProductID IS NOT NULL GROUP BY CustomerID, ProductID)
) WHERE rank <= 3
"""
BEST_SELLERS = STAR_BASE + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC NULLS LAST, f.ProductID) AS INTEGER) AS rank, f.ProductID, p.Item, volume, revenue
FROM (SELECT ProductID, CAST(SUM(Quantity) AS BIGINT) AS volume, CAST(SUM(SalesAmount) AS DECIMAL(28,2)) AS revenue
      FROM fact WHERE ProductID IS NOT NULL GROUP BY ProductID) f
LEFT JOIN prod_by_id p ON p.ProductID = f.ProductID
ORDER BY volume DESC NULLS LAST, f.ProductID LIMIT 10
"""
SALES_BY_SIZE = STAR_BASE + f" SELECT ItemSize, {LINES} AS lines, {VOLUME} AS volume, {REVENUE} AS revenue FROM wide GROUP BY ItemSize"
PRODUCT_PERIOD_SALES = STAR_BASE + f"""
SELECT yyyymm, ProductID, revenue, volume,
  CAST(row_number() OVER (PARTITION BY yyyymm ORDER BY revenue DESC NULLS LAST, ProductID) AS INTEGER) AS rank
FROM (SELECT yyyymm, ProductID, {REVENUE} AS revenue, {VOLUME} AS volume FROM wide
      WHERE ProductID IS NOT NULL AND yyyymm IS NOT NULL GROUP BY yyyymm, ProductID)
"""
COMPARE_PERIODS = STAR_BASE + f""",
monthly AS (SELECT yyyymm, {REVENUE} AS revenue FROM wide WHERE yyyymm IS NOT NULL GROUP BY yyyymm),
indexed AS (
  SELECT yyyymm, revenue,
    CAST(substr(yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(yyyymm, 5, 2) AS INTEGER) - 2 AS prev_index
  FROM monthly
)
SELECT i.yyyymm, i.revenue, printf('%04d%02d', i.prev_index // 12, i.prev_index % 12 + 1) AS prev_yyyymm,
  m.revenue AS prev_revenue, CAST(i.revenue - m.revenue AS DECIMAL(29,2)) AS change,
  CAST(i.revenue - m.revenue AS DOUBLE) / NULLIF(CAST(m.revenue AS DOUBLE), 0) AS pct_change
FROM indexed i LEFT JOIN monthly m ON m.yyyymm = printf('%04d%02d', i.prev_index // 12, i.prev_index % 12 + 1)
"""
SUMMARIZE_BY_ATTRIBUTES = STAR_BASE + """
SELECT Year, ItemSize, CAST(SUM(Quantity) AS BIGINT) AS Quantity, CAST(SUM(Tax) AS DECIMAL(28,4)) AS Tax,
  CAST(SUM(SalesAmount) AS DECIMAL(28,2)) AS SalesAmount
FROM wide WHERE Month = 12 GROUP BY Year, ItemSize
"""
EMPTY_DATES = "(SELECT CAST(NULL AS DATE) AS OrderDate, 0 AS Day, 0 AS Month, 0 AS Year, '' AS mmmyyyy, '' AS yyyymm WHERE false)"
EMPTY_CUSTOMERS = "(SELECT '' AS CustomerName, '' AS Email, '' AS First, '' AS Last, CAST(0 AS BIGINT) AS CustomerID WHERE false)"
EMPTY_PRODUCTS = "(SELECT '' AS Item, '' AS ItemName, '' AS ItemSize, CAST(0 AS BIGINT) AS ProductID WHERE false)"
MATCH_KEY = "t.SalesOrderNumber IS NOT DISTINCT FROM s.SalesOrderNumber AND t.SalesOrderLineNumber IS NOT DISTINCT FROM s.SalesOrderLineNumber"
_SILVER_VALUES = ["OrderDate", "CustomerName", "Email", "Item", "Quantity", "UnitPrice", "Tax", "FileName", "IsFlagged"]

# Run 1 loads the lines landed before 2020 into empty stores; run 2 merges the
# lines landed from 2019-07 into Silver and rebuilds the star over run 1's
# dimensions, so the final fact is the fact of the merged Silver.
GOLD_TWO_BATCH_LOAD = with_ctes(
    TYPED_LINES,
    "run1_lines AS (SELECT * FROM typed_lines WHERE landed_at < TIMESTAMPTZ '2020-01-01 00:00:00+00')",
    "run2_lines AS (SELECT * FROM typed_lines WHERE landed_at >= TIMESTAMPTZ '2019-07-01 00:00:00+00')",
    silver_cte(RUN_TS, "run1_lines", "silver1"),
    silver_cte(NEXT_RUN_TS, "run2_lines", "batch2"),
    "silver AS (SELECT t.SalesOrderNumber, t.SalesOrderLineNumber, "
    + ", ".join(f"CASE WHEN s.hit THEN s.{c} ELSE t.{c} END AS {c}" for c in _SILVER_VALUES)
    + ", t.CreatedTS, CASE WHEN s.hit THEN s.ModifiedTS ELSE t.ModifiedTS END AS ModifiedTS"
    + f" FROM silver1 t LEFT JOIN (SELECT *, true AS hit FROM batch2) s ON {MATCH_KEY}"
    + f" UNION ALL SELECT {SILVER_COLS} FROM batch2 s WHERE NOT EXISTS (SELECT 1 FROM silver1 t WHERE {MATCH_KEY}))",
    gold_ctes(EMPTY_DATES, EMPTY_CUSTOMERS, EMPTY_PRODUCTS, silver="silver1", p="r1_"),
    gold_ctes("r1_dimdate", "r1_dimcustomer", "r1_dimproduct"),
) + f" SELECT {FACT_COLS} FROM fact"

RERUN_UNCHANGED = SILVER_BASE + """
SELECT table_name, CAST(0 AS BIGINT) AS only_before, CAST(0 AS BIGINT) AS only_after,
  CAST(CASE WHEN table_name = 'silver_orders' THEN (SELECT COUNT(*) FROM silver) ELSE 0 END AS BIGINT) AS modified_changed
FROM (VALUES ('silver_orders'), ('dimdate_gold'), ('dimcustomer_gold'), ('dimproduct_gold'), ('factsales_gold')) t(table_name)
"""

WITHDRAW_DELIVERY = with_ctes(TYPED_LINES, silver_rows_cte("landed_at", name="batch_rows")) + f""",
judged AS (SELECT *, landed_at >= TIMESTAMPTZ '2020-06-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2020-07-01 00:00:00+00' AS withdrawn FROM batch_rows),
t AS (SELECT SalesOrderNumber, SalesOrderLineNumber, MAX(landed_at) AS last_withdrawn FROM judged WHERE withdrawn GROUP BY ALL),
s AS (
  SELECT * FROM (
    SELECT *, MIN(landed_at) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber) AS first_seen,
      row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY landed_at DESC, {WINNER}) AS rn
    FROM judged WHERE NOT withdrawn
  ) WHERE rn = 1
)
SELECT t.SalesOrderNumber, t.SalesOrderLineNumber,
  CASE WHEN s.landed_at IS NULL THEN 'deleted' WHEN s.landed_at > t.last_withdrawn THEN 'kept' ELSE 'restored' END AS action,
  s.OrderDate, s.CustomerName, s.Email, s.Item, s.Quantity, s.UnitPrice, s.Tax, s.FileName, s.IsFlagged, s.first_seen AS CreatedTS, s.ModifiedTS
FROM t LEFT JOIN s ON {MATCH_KEY}
"""
FORGET_CUSTOMER = STAR_BASE + """,
forgotten AS (
  SELECT CustomerID FROM dimcustomer WHERE Email = 'compras@horizonte-distrib.example'
    OR (lower(CustomerName) = 'distribuidora horizonte exemplo ltda' AND Email IN ('', 'unknown@unknown.com'))
),
member AS (
  SELECT COALESCE(MIN(CustomerID) FILTER (WHERE CustomerName = 'Unknown' AND Email = 'unknown@unknown.com'), MAX(CustomerID) + 1) AS id FROM dimcustomer
),
moved AS (SELECT * REPLACE (CASE WHEN CustomerID IN (FROM forgotten) THEN (FROM member) ELSE CustomerID END AS CustomerID) FROM fact)
SELECT SalesOrderNumber, SalesOrderLineNumber, CustomerID,
  CASE WHEN CustomerID = (FROM member) THEN 'Unknown' ELSE CustomerName END AS CustomerName,
  CASE WHEN CustomerID = (FROM member) THEN 'unknown@unknown.com' ELSE Email END AS Email, SalesAmount
FROM moved LEFT JOIN cust_by_id USING (CustomerID)
"""
PRODUCTS_BOUGHT_TOGETHER = STAR_BASE + """,
baskets AS (SELECT DISTINCT SalesOrderNumber, ProductID FROM fact WHERE SalesOrderNumber IS NOT NULL AND ProductID IS NOT NULL),
held AS (SELECT ProductID, COUNT(*) AS n FROM baskets GROUP BY ProductID)
SELECT a.ProductID AS product_a, b.ProductID AS product_b, COUNT(*) AS orders, ANY_VALUE(x.n) AS orders_a, ANY_VALUE(y.n) AS orders_b,
  CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT SalesOrderNumber) FROM baskets) / (CAST(ANY_VALUE(x.n) AS DOUBLE) * ANY_VALUE(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.SalesOrderNumber = b.SalesOrderNumber AND a.ProductID < b.ProductID
JOIN held x ON x.ProductID = a.ProductID JOIN held y ON y.ProductID = b.ProductID
GROUP BY a.ProductID, b.ProductID
"""


def all_queries() -> dict[str, str]:
    """Query name -> DuckDB statement, for every job whose result SQL can
    state exactly."""
    return {
        "parse_order_lines": PARSE_ORDER_LINES,
        "flag_early_orders": FLAG_EARLY_ORDERS,
        "clean_customer_fields": CLEAN_CUSTOMER_FIELDS,
        "split_customer_name": SPLIT_CUSTOMER_NAME,
        "split_item": SPLIT_ITEM,
        "date_attributes": DATE_ATTRIBUTES,
        "malformed_order_rows": MALFORMED_ORDER_ROWS,
        "quarantine_order_lines": QUARANTINE_ORDER_LINES,
        "silver_first_load": SILVER_FIRST_LOAD,
        "silver_from_csv_folder": SILVER_FROM_CSV_FOLDER,
        "load_audit_log": LOAD_AUDIT_LOG,
        "order_line_history": ORDER_LINE_HISTORY,
        "revenue_restatements": REVENUE_RESTATEMENTS,
        "repair_stored_silver": REPAIR_STORED_SILVER,
        "silver_merge_prior": SILVER_MERGE_PRIOR,
        "silver_batch_replay": SILVER_BATCH_REPLAY,
        "stream_orders_to_silver": SILVER_BATCH_REPLAY,
        "line_sales_amount": LINE_SALES_AMOUNT,
        "conflicting_key_versions": CONFLICTING_KEY_VERSIONS,
        "dedup_loss_by_file": DEDUP_LOSS_BY_FILE,
        "distinct_order_dates": DISTINCT_ORDER_DATES,
        "null_profile": NULL_PROFILE,
        "duplicate_keys": DUPLICATE_KEYS,
        "latest_silver_rows": LATEST_SILVER_ROWS,
        "flagged_orders": FLAGGED_ORDERS,
        "first_load_customer_keys": FIRST_LOAD_CUSTOMER_KEYS,
        "first_load_product_keys": FIRST_LOAD_PRODUCT_KEYS,
        "new_customer_members": NEW_CUSTOMER_MEMBERS,
        "max_surrogate_keys": MAX_SURROGATE_KEYS,
        "evolve_date_dimension_schema": EVOLVE_DATE_DIMENSION_SCHEMA,
        "gold_date_dimension": GOLD_DATE_DIMENSION,
        "gold_customer_dimension": GOLD_CUSTOMER_DIMENSION,
        "gold_product_dimension": GOLD_PRODUCT_DIMENSION,
        "gold_sales_fact": GOLD_SALES_FACT,
        "resume_after_stop": GOLD_SALES_FACT,
        "customer_identity_splits": CUSTOMER_IDENTITY_SPLITS,
        "date_key_unique": DATE_KEY_UNIQUE,
        "null_date_keys": NULL_DATE_KEYS,
        "orphan_keys": ORPHAN_KEYS,
        "layer_counts": LAYER_COUNTS,
        "star_wide_view": STAR_WIDE_VIEW,
        "sales_entity_rows": SALES_ENTITY_ROWS,
        "master_entity_rows": MASTER_ENTITY_ROWS,
        "sales_totals": SALES_TOTALS,
        "sales_averages": SALES_AVERAGES,
        "sales_by_day": SALES_BY_DAY,
        "sales_by_month": SALES_BY_MONTH,
        "sales_by_year": SALES_BY_YEAR,
        "sales_by_customer": SALES_BY_CUSTOMER,
        "sales_by_product": SALES_BY_PRODUCT,
        "customer_month_sales": CUSTOMER_MONTH_SALES,
        "purchase_frequency": PURCHASE_FREQUENCY,
        "average_ticket": AVERAGE_TICKET,
        "customer_top_products": CUSTOMER_TOP_PRODUCTS,
        "best_sellers": BEST_SELLERS,
        "sales_by_size": SALES_BY_SIZE,
        "product_period_sales": PRODUCT_PERIOD_SALES,
        "compare_periods": COMPARE_PERIODS,
        "summarize_by_attributes": SUMMARIZE_BY_ATTRIBUTES,
        "withdraw_delivery": WITHDRAW_DELIVERY,
        "forget_customer": FORGET_CUSTOMER,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
        "incremental_refresh_run": INCREMENTAL_REFRESH_RUN,
        "rerun_unchanged": RERUN_UNCHANGED,
        "gold_two_batch_load": GOLD_TWO_BATCH_LOAD,
    }
