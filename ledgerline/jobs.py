"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  The inputs are:

* ``order_lines``: Bronze order lines (text fields, one row per file line);
* ``order_archives``: delivered ZIP archives of order CSV files;
* ``prior_silver_orders``, ``prior_dimcustomer``, ``prior_dimproduct``,
  ``prior_dimdate``: tables as an earlier run left them.

Jobs that store tables write them to a fresh folder under the session's
shared checkpoint directory and register them in a fresh catalog database,
so runs never collide.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import clean_email, clean_name, sales_amount
from ledgerline.functions.flags import DEFAULT_CUTOFF, flag_before
from ledgerline.functions.parsing import blank_to_null
from ledgerline.operators import latest_rows, max_key, new_members, preview
from ledgerline.plans import erasure, gold, history, load_audit, pipeline, quality, questions, refresh, repair, trace, withdraw
from ledgerline.plans.silver import WINNER_ORDER, batch_versions, silver_first_load, silver_rows
from ledgerline.plans.star import SALES_ENTITY, Star, customer_lookup, entity_view, master_entities, publish_entities, star_wide_view
from ledgerline.schemas import ORDER_KEY, SILVER_COLUMNS
from ledgerline.session import materialize, small_scans, work_area
from ledgerline.sources import archives as arch
from ledgerline.sources import csv_folder
from ledgerline.sources.bronze import parse_order_lines
from ledgerline.sources.tables import TableStore

UTC = dt.timezone.utc
RUN_TS = dt.datetime(2024, 1, 1, tzinfo=UTC)
NEXT_RUN_TS = dt.datetime(2024, 1, 2, tzinfo=UTC)
CUTOFF = DEFAULT_CUTOFF
ARCHIVE_SOURCE = "order_archives"

# Parameters of the example chat question.
QUESTION_CUSTOMER = "Distribuidora Horizonte Exemplo Ltda"
QUESTION_EMAIL = "compras@horizonte-distrib.example"
QUESTION_MONTH = "202003"


# Inputs -------------------------------------------------------------------------------------


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table of the tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def typed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze order lines with typed fields."""
    return parse_order_lines(table(spark, tables_dir, "order_lines"))


def silver(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """First Silver load of all Bronze lines, written once because every
    Gold build reads it."""
    with small_scans(spark):
        return materialize(silver_first_load(typed_lines(spark, tables_dir), CUTOFF, run_ts), "silver")


def new_store(spark: SparkSession, label: str) -> TableStore:
    """An empty table store in a fresh folder and catalog database."""
    root = work_area(spark, label)
    return TableStore(spark, root, f"ledgerline_{label}_{uuid.uuid4().hex[:8]}")


def new_batch_store(spark: SparkSession, label: str) -> TableStore:
    """An empty store for Silver that is merged batch by batch."""
    return pipeline.batch_store(spark, work_area(spark, label), f"ledgerline_{label}_{uuid.uuid4().hex[:8]}")


DIMENSIONS = ("customer", "product", "date")


def star(spark: SparkSession, tables_dir: str, lines: DataFrame | None = None, dimensions: Sequence[str] = DIMENSIONS) -> Star:
    """The star of one load over the prior dimensions, built in memory.

    Only the named ``dimensions`` are built; the fact lacks the keys of the others."""
    lines = silver(spark, tables_dir) if lines is None else lines
    builders = {"customer": gold.build_customer_dimension, "product": gold.build_product_dimension, "date": gold.build_date_dimension}
    built = {name: builders[name](lines, table(spark, tables_dir, f"prior_dim{name}")) if name in dimensions else None for name in DIMENSIONS}
    return Star(gold.build_fact(lines, *built.values()), **built)


# Bronze -----------------------------------------------------------------------------------


def parse_order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze lines with typed fields; unreadable values become NULL."""
    return typed_lines(spark, tables_dir)


def flag_early_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Bronze line flagged when ordered before the audit cutoff."""
    return typed_lines(spark, tables_dir).select(
        "file_name", "line_no", "OrderDate", flag_before(F.col("OrderDate"), CUTOFF).alias("IsFlagged")
    )


def clean_customer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw name + e-mail pair and its cleaned identity."""
    raw = table(spark, tables_dir, "order_lines").select(
        blank_to_null(F.col("CustomerName")).alias("raw_name"), blank_to_null(F.col("Email")).alias("raw_email")
    ).distinct()
    return raw.select(
        "raw_name", "raw_email", clean_name(F.col("raw_name")).alias("CustomerName"), clean_email(F.col("raw_email")).alias("Email")
    )


def split_customer_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and second word of every cleaned Silver customer name."""
    names = silver(spark, tables_dir).select("CustomerName").distinct()
    return gold.customer_attributes(names).select("CustomerName", "First", "Last")


def split_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and size parsed from every distinct Bronze item text."""
    items = typed_lines(spark, tables_dir).select("Item").filter(F.col("Item").isNotNull()).distinct()
    return gold.product_attributes(items).select("Item", "ItemName", "ItemSize")


def date_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every distinct valid Bronze order date."""
    return gold.observed_dates(typed_lines(spark, tables_dir)).select("OrderDate", "DateKey", "Day", "Month", "Year", "mmmyyyy", "yyyymm")


def malformed_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze file: rows, rows with unreadable values, rows without a key."""
    return quality.malformed_rows(table(spark, tables_dir, "order_lines"))


# Silver -----------------------------------------------------------------------------------


def silver_first_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First Silver load, stored as ``silver_orders``."""
    store = new_store(spark, "silver")
    return pipeline.load_silver(store, typed_lines(spark, tables_dir), CUTOFF, RUN_TS)


def silver_from_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files landed in one folder, some without a header line, loaded from
    there into an empty Silver table."""
    store = new_store(spark, "csv_folder")
    files = table(spark, tables_dir, "order_csv_files")
    folder = f"{store.root}/bronze"
    store.write("bronze_files", csv_folder.land_files(files, folder))
    lines = csv_folder.data_lines(csv_folder.read_lines(spark, folder), files.filter("has_header"))
    return pipeline.load_silver(store, csv_folder.order_lines(lines), CUTOFF, RUN_TS)


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landing batch did to Silver, as a stored audit table."""
    return load_audit.append_load_audit(new_store(spark, "load_audit"), typed_lines(spark, tables_dir), CUTOFF)


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that each order line has had and when it held, as a stored table."""
    store = new_store(spark, "history")
    return store.write(history.HISTORY_TABLE, history.order_line_history(typed_lines(spark, tables_dir), CUTOFF))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as first reported and now, and what late and
    corrected lines did to it."""
    batches = table(spark, tables_dir, "order_lines").select("landed_at").distinct()
    return history.revenue_restatements(order_line_history(spark, tables_dir), batches)


def repair_stored_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored Silver table with repeated keys, brought back to one row per key."""
    store = new_store(spark, "repair")
    pipeline.seed(store, {pipeline.SILVER_TABLE: table(spark, tables_dir, "prior_silver_orders")})
    return repair.repair_silver(store)


def quarantine_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only sound Bronze lines into Silver; one row per problem of the
    lines that were set aside."""
    rejected = pipeline.load_valid_lines(new_store(spark, "quarantine"), table(spark, tables_dir, "order_lines"), CUTOFF, RUN_TS)
    return rejected.select("file_name", "line_no", F.inline("problems"))


def silver_merge_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A later load upserted into the stored prior Silver table."""
    store = new_store(spark, "silver_merge")
    pipeline.seed(store, {pipeline.SILVER_TABLE: table(spark, tables_dir, "prior_silver_orders").select(*SILVER_COLUMNS)})
    return pipeline.load_silver(store, typed_lines(spark, tables_dir), CUTOFF, NEXT_RUN_TS)


def silver_batch_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rebuilt by merging each landing batch in turn."""
    store = new_batch_store(spark, "replay")
    return pipeline.replay_batches(store, typed_lines(spark, tables_dir), CUTOFF)


def withdraw_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deliveries of June 2020 taken out of a stored Silver table and its
    star again; every key they held and what became of it."""
    store = refresh.open_store(spark, work_area(spark, "withdraw"), f"ledgerline_withdraw_{uuid.uuid4().hex[:8]}", buckets=8)
    lines = typed_lines(spark, tables_dir)
    pipeline.load_gold(store, store.write(pipeline.SILVER_TABLE, batch_versions(lines, CUTOFF)))
    since, until = (F.lit(dt.datetime(2020, month, 1, tzinfo=UTC)) for month in (6, 7))
    june = lines.filter((F.col("landed_at") >= since) & (F.col("landed_at") < until))
    return withdraw.withdraw_deliveries(store, lines, june, CUTOFF)


def line_sales_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax-inclusive amount of every Silver line."""
    return silver(spark, tables_dir).select(
        *ORDER_KEY, sales_amount(F.col("Quantity"), F.col("UnitPrice"), F.col("Tax")).alias("SalesAmount")
    )


def conflicting_key_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered in several differing versions and the winning file.

    The winner is greatest by file name first, so the winning file is the
    greatest file holding the key; one aggregation answers everything.
    """
    rows = silver_rows(typed_lines(spark, tables_dir), CUTOFF, RUN_TS)
    version = F.struct(*[c for c in WINNER_ORDER if c != "FileName"])
    per_key = rows.groupBy(*ORDER_KEY).agg(
        F.count_distinct(version).alias("versions"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("FileName").alias("files"),
        F.max("FileName").alias("winning_file"),
    )
    return per_key.filter(F.col("versions") >= 2).select(*ORDER_KEY, "versions", "copies", "files", "winning_file")


def dedup_loss_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Bronze file: its rows, how many won their key, how many lost."""
    rows = table(spark, tables_dir, "order_lines").groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    kept = silver(spark, tables_dir).groupBy(F.col("FileName").alias("file_name")).agg(F.count(F.lit(1)).alias("kept"))
    joined = rows.join(kept, "file_name", "left").withColumn("kept", F.coalesce("kept", F.lit(0)).cast("long"))
    return joined.select("file_name", "rows", "kept", (F.col("rows") - F.col("kept")).alias("dropped"))


def distinct_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Silver order dates (a missing date is one value) and the
    number of undated lines."""
    counts = quality.distinct_with_nulls(silver(spark, tables_dir), "OrderDate")
    return counts.select(F.col("distinct_values").alias("distinct_dates"), F.col("null_values").alias("null_dates"))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per Silver column."""
    return quality.null_profile(silver(spark, tables_dir), SILVER_COLUMNS)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys stored more than once in the prior Silver table."""
    return quality.duplicate_keys(table(spark, tables_dir, "prior_silver_orders"), ORDER_KEY)


def latest_silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest Silver lines by order date."""
    return latest_rows(silver(spark, tables_dir), "OrderDate", 10, ORDER_KEY)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten Silver rows."""
    return preview(silver(spark, tables_dir).select(*SILVER_COLUMNS), 10)


def flagged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged Silver lines per month."""
    return questions.flagged_orders(silver(spark, tables_dir))


# Gold -------------------------------------------------------------------------------------


def first_load_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension of a first load: keys 1..n in name, e-mail order."""
    return gold.build_customer_dimension(silver(spark, tables_dir))


def first_load_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension of a first load: keys 1..n in item order."""
    return gold.build_product_dimension(silver(spark, tables_dir))


def new_customer_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver name + e-mail pairs the prior customer dimension lacks."""
    return new_members(silver(spark, tables_dir), table(spark, tables_dir, "prior_dimcustomer"), ["CustomerName", "Email"])


def max_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest stored key of each dimension (0 when empty)."""
    customer = max_key(table(spark, tables_dir, "prior_dimcustomer"), "CustomerID").select(F.lit("customer").alias("dimension"), "max_key")
    product = max_key(table(spark, tables_dir, "prior_dimproduct"), "ProductID").select(F.lit("product").alias("dimension"), "max_key")
    return customer.unionByName(product)


def evolve_date_dimension_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored prior date dimension gains ``DateKey`` in place."""
    store = new_store(spark, "evolve")
    pipeline.seed(store, {pipeline.DATE_TABLE: table(spark, tables_dir, "prior_dimdate")})
    evolved = store.add_missing_columns(pipeline.DATE_TABLE, gold.DATE_KEY_FIELD)
    return evolved.select(*gold.DIM_DATE.names)


def _seeded_store(spark: SparkSession, tables_dir: str, label: str) -> TableStore:
    """A new store holding the prior dimensions as its starting state."""
    store = new_store(spark, label)
    pipeline.seed(
        store,
        {
            pipeline.DATE_TABLE: table(spark, tables_dir, "prior_dimdate"),
            pipeline.CUSTOMER_TABLE: table(spark, tables_dir, "prior_dimcustomer"),
            pipeline.PRODUCT_TABLE: table(spark, tables_dir, "prior_dimproduct"),
        },
    )
    return store


def _stored_load(spark: SparkSession, tables_dir: str, label: str) -> Star:
    """One full load of the Bronze lines into a seeded store."""
    store = _seeded_store(spark, tables_dir, label)
    return pipeline.run_load(store, typed_lines(spark, tables_dir), CUTOFF, RUN_TS)


def gold_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed Silver dates merged into the stored prior date dimension."""
    store = _seeded_store(spark, tables_dir, "gold_date")
    lines = pipeline.load_silver(store, typed_lines(spark, tables_dir), CUTOFF, RUN_TS)
    return pipeline.load_date_dimension(store, lines).select(*gold.DIM_DATE.names)


def gold_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer dimension extended with Silver's new pairs."""
    store = _seeded_store(spark, tables_dir, "gold_customer")
    lines = pipeline.load_silver(store, typed_lines(spark, tables_dir), CUTOFF, RUN_TS)
    return pipeline.load_customer_dimension(store, lines)


def gold_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored product dimension extended with Silver's new items."""
    store = _seeded_store(spark, tables_dir, "gold_product")
    lines = pipeline.load_silver(store, typed_lines(spark, tables_dir), CUTOFF, RUN_TS)
    return pipeline.load_product_dimension(store, lines)


def gold_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sales fact of one full load over the prior dimensions."""
    return _stored_load(spark, tables_dir, "gold_fact").fact


def forget_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer erased from stored Bronze lines, Silver and the star; every
    sale with the customer it belongs to afterwards."""
    earlier = _seeded_store(spark, tables_dir, "forget")
    store = refresh.open_store(spark, earlier.root, f"{earlier.database}_next", buckets=8)
    bronze = store.write(pipeline.BRONZE_TABLE, table(spark, tables_dir, "order_lines"))
    loaded = pipeline.run_load(store, parse_order_lines(bronze), CUTOFF, RUN_TS)
    erasure.forget_customer(store, QUESTION_CUSTOMER, QUESTION_EMAIL)
    left = Star(store.read(pipeline.FACT_TABLE), store.read(pipeline.CUSTOMER_TABLE), loaded.product, loaded.date)
    return left.fact.join(customer_lookup(left), "CustomerID", "left").select(*ORDER_KEY, "CustomerID", "CustomerName", "Email", "SalesAmount")


def customer_identity_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails held by several customer rows of the extended dimension."""
    dim = gold.build_customer_dimension(silver(spark, tables_dir), table(spark, tables_dir, "prior_dimcustomer"))
    return (
        dim.groupBy("Email")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_distinct("CustomerName").alias("names"),
            F.min("CustomerID").alias("lowest_id"),
            F.max("CustomerID").alias("highest_id"),
        )
        .filter(F.col("customers") >= 2)
    )


def date_key_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether DateKey identifies the rows of the merged date dimension."""
    dim = gold.build_date_dimension(silver(spark, tables_dir), table(spark, tables_dir, "prior_dimdate"))
    return quality.date_key_unique(dim)


def null_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows without a date link and their Silver order date."""
    lines = silver(spark, tables_dir)
    return quality.null_date_keys(star(spark, tables_dir, lines, ["date"]).fact, lines)


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and dangling foreign keys per star relationship."""
    return quality.orphan_keys(star(spark, tables_dir))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per layer of one load and rows removed by deduplication."""
    lines = silver(spark, tables_dir)
    s = star(spark, tables_dir, lines)
    counts = quality.layer_counts(
        {
            "bronze_lines": table(spark, tables_dir, "order_lines"),
            "silver_rows": lines,
            "dimdate_rows": s.date,
            "dimcustomer_rows": s.customer,
            "dimproduct_rows": s.product,
            "fact_rows": s.fact,
        }
    )
    # Only the two stored tables are counted again, which reads no rows.
    stored = quality.layer_counts({"bronze_lines": table(spark, tables_dir, "order_lines"), "silver_rows": lines})
    totals = stored.groupBy().pivot("measure", ["bronze_lines", "silver_rows"]).agg(F.first("value"))
    removed = totals.select(F.lit("dedup_removed").alias("measure"), (F.col("bronze_lines") - F.col("silver_rows")).alias("value"))
    return counts.unionByName(removed)


def star_wide_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per sale with its customer, product and date attributes."""
    return star_wide_view(star(spark, tables_dir))


def sales_entity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows projected to the Sales entity's properties."""
    return entity_view(star(spark, tables_dir), "sales").select(*SALES_ENTITY)


def master_entity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Customer, Product and Date entities of the business vocabulary, for
    readers that do not know the Gold tables.  Each is also a view of its name in
    the store's database."""
    store = _seeded_store(spark, tables_dir, "entities")
    lines = pipeline.load_silver(store, typed_lines(spark, tables_dir), CUTOFF, RUN_TS)
    for load in (pipeline.load_customer_dimension, pipeline.load_product_dimension, pipeline.load_date_dimension):
        load(store, lines)
    entities = {name: spark.table(view) for name, view in publish_entities(store).items()}
    return master_entities(Star(fact=None, **entities))


# Questions --------------------------------------------------------------------------------


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall revenue, volume, tax, lines and orders."""
    return questions.sales_totals(star(spark, tables_dir, dimensions=[]))


def sales_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line amount and mean quantity per sale line."""
    return questions.sales_averages(star(spark, tables_dir, dimensions=[]))


def sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, volume and revenue per DateKey."""
    return questions.sales_by_period(star(spark, tables_dir, dimensions=["date"]), "day")


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, volume and revenue per calendar month."""
    return questions.sales_by_period(star(spark, tables_dir, dimensions=["date"]), "month")


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by year, from raw Bronze lines through Silver and the star."""
    return questions.sales_by_period(star(spark, tables_dir, dimensions=["date"]), "year")


def sales_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders, volume and revenue per customer."""
    return questions.sales_by_customer(star(spark, tables_dir, dimensions=["customer"]))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, volume and revenue per product."""
    return questions.sales_by_product(star(spark, tables_dir, dimensions=["product"]))


def customer_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer's sales in one month, as a chat question would ask."""
    return questions.customer_month_sales(star(spark, tables_dir, dimensions=["customer", "date"]), QUESTION_CUSTOMER, QUESTION_EMAIL, QUESTION_MONTH)


def purchase_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and first and last order date per customer."""
    return questions.purchase_frequency(star(spark, tables_dir, dimensions=["customer", "date"]))


def average_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order (not per line) for each month."""
    return questions.average_ticket(star(spark, tables_dir, dimensions=["date"]), "month")


def customer_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's three most bought products by volume."""
    return questions.customer_top_products(star(spark, tables_dir, dimensions=["customer", "product"]), 3)


def best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by volume."""
    return questions.best_sellers(star(spark, tables_dir, dimensions=["product"]), 10, "volume")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two products that share an order, and how much more often than by chance."""
    return questions.products_bought_together(star(spark, tables_dir, dimensions=["product"]))


def sales_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, volume and revenue per product size."""
    return questions.sales_by_size(star(spark, tables_dir, dimensions=["product"]))


def product_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's monthly revenue and volume with its rank in the month."""
    return questions.product_period_sales(star(spark, tables_dir, dimensions=["product", "date"]), "month")


def compare_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month revenue change against the previous calendar month."""
    return questions.compare_periods(star(spark, tables_dir, dimensions=["date"]), 1)


def summarize_by_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """December sums of the sale measures by year and item size."""
    return questions.summarize(star(spark, tables_dir, dimensions=["product", "date"]), ["Year", "ItemSize"], ["Quantity", "Tax", "SalesAmount"], "Month = 12")


# Archives ---------------------------------------------------------------------------------


def extract_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV member of every delivered archive with its bytes."""
    return arch.extract_archives(table(spark, tables_dir, "order_archives"))


def ingest(spark: SparkSession, tables_dir: str, label: str = "ingest") -> tuple[TableStore, str, DataFrame]:
    """Land the archives into a fresh store; returns the store, its Bronze
    folder and the stored manifest."""
    store = new_store(spark, label)
    bronze_dir = f"{store.root}/bronze"
    manifest = store.write("bronze_files", arch.land_archives(table(spark, tables_dir, "order_archives"), bronze_dir))
    store.append("ingest_audit", arch.ingest_audit(manifest, ARCHIVE_SOURCE, RUN_TS))
    return store, bronze_dir, manifest


def landed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After landing all archives: the Bronze files by name with their sizes,
    listed from storage without reading their content."""
    _, bronze_dir, _ = ingest(spark, tables_dir, "inventory")
    return arch.file_inventory(spark, bronze_dir).select("file_name", F.col("length").alias("bytes"))


def ingest_order_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land all archive CSV members in one flat Bronze folder; the manifest."""
    return ingest(spark, tables_dir, "ingest")[2]


def ingest_audit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit row appended by one ingest run."""
    store, _, _ = ingest(spark, tables_dir, "audit")
    return store.read("ingest_audit")


def archive_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order lines of the landed archive files."""
    _, bronze_dir, files = ingest(spark, tables_dir, "archive_rows")
    return arch.type_landed_lines(arch.read_landed_lines(files, bronze_dir))


def archive_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, lines of the wrong width, lines with bad values."""
    _, bronze_dir, files = ingest(spark, tables_dir, "archive_bad")
    return quality.malformed_lines(arch.read_landed_lines(files, bronze_dir), files)


def sale_source_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every Silver row built from the archives: the archive, member and
    line it was taken from, and how many lines hold its key."""
    _, bronze_dir, files = ingest(spark, tables_dir, "trace")
    return trace.trace_lines(arch.type_landed_lines(arch.read_landed_lines(files, bronze_dir)), files)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives -> Bronze -> Silver -> Gold from empty stores; rows per layer."""
    store, bronze_dir, files = ingest(spark, tables_dir, "full_refresh")
    lines = arch.type_landed_lines(arch.read_landed_lines(files, bronze_dir))
    bronze = store.write("bronze_lines", lines)
    result = pipeline.run_load(store, bronze, CUTOFF, RUN_TS)
    return quality.layer_counts(
        {
            "bronze_lines": bronze,
            "silver_orders": store.read(pipeline.SILVER_TABLE),
            "dimdate_gold": result.date,
            "dimcustomer_gold": result.customer,
            "dimproduct_gold": result.product,
            "factsales_gold": result.fact,
        }
    ).select(F.col("measure").alias("layer"), F.col("value").alias("rows"))


def strict_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives -> Bronze files read by Spark's CSV reader -> a strict load
    that checks Silver keys and fact links before each next write; rows per
    layer.  Agrees with :func:`full_refresh_run`, which splits the same files
    in Python."""
    store, bronze_dir, _ = ingest(spark, tables_dir, "strict_refresh")
    glob = f"{bronze_dir}/{arch.CSV_GLOB}"
    result = pipeline.run_pipeline(spark, glob, store, CUTOFF, RUN_TS, strict=True)
    return quality.layer_counts(
        {
            "bronze_lines": arch.read_orders_csv(spark, glob),
            "silver_orders": store.read(pipeline.SILVER_TABLE),
            "dimdate_gold": result.date,
            "dimcustomer_gold": result.customer,
            "dimproduct_gold": result.product,
            "factsales_gold": result.fact,
        }
    ).select(F.col("measure").alias("layer"), F.col("value").alias("rows"))


# Reruns -----------------------------------------------------------------------------------


def gold_two_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two overlapping loads into empty stores; the final fact."""
    store = new_store(spark, "two_batch")
    lines = typed_lines(spark, tables_dir)
    first = lines.filter(F.col("landed_at") < F.lit(dt.datetime(2020, 1, 1, tzinfo=UTC)))
    second = lines.filter(F.col("landed_at") >= F.lit(dt.datetime(2019, 7, 1, tzinfo=UTC)))
    pipeline.run_load(store, first, CUTOFF, RUN_TS)
    return pipeline.run_load(store, second, CUTOFF, NEXT_RUN_TS).fact


def incremental_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily run that continues the store of an earlier session, found by its
    location alone; the sales fact it leaves."""
    earlier = _seeded_store(spark, tables_dir, "incremental")
    pipeline.seed(earlier, {pipeline.SILVER_TABLE: table(spark, tables_dir, "prior_silver_orders").select(*SILVER_COLUMNS)})
    store = refresh.open_store(spark, earlier.root, f"{earlier.database}_next", buckets=8)
    return refresh.refresh(store, typed_lines(spark, tables_dir), CUTOFF, NEXT_RUN_TS).fact


def rerun_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same input twice; per table, rows changed by the rerun."""
    store = _seeded_store(spark, tables_dir, "rerun")
    lines = typed_lines(spark, tables_dir)
    pipeline.run_load(store, lines, CUTOFF, RUN_TS)
    before = {name: store.version(name) for name in [pipeline.SILVER_TABLE, *pipeline.GOLD_TABLES]}
    pipeline.run_load(store, lines, CUTOFF, NEXT_RUN_TS)
    parts = []
    for name, version in before.items():
        old, new = store.read_version(name, version), store.read(name)
        cols = [c for c in new.columns if c in old.columns]
        none = F.lit(0).cast("long")
        parts.append(quality.rerun_diff(old.select(*cols), new.select(*cols)).select(F.lit(name).alias("table_name"), "only_before", "only_after", none.alias("modified_changed")))
        if name == pipeline.SILVER_TABLE:
            changed = quality.changed_values(old, new, ORDER_KEY, "ModifiedTS")
            parts.append(changed.select(F.lit(name).alias("table_name"), none.alias("only_before"), none.alias("only_after"), F.col("changed").alias("modified_changed")))
    counts = ["only_before", "only_after", "modified_changed"]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in counts])


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load that stopped after Silver and the date dimension, then rerun
    from the start; the stored fact afterwards."""
    store = _seeded_store(spark, tables_dir, "resume")
    lines = typed_lines(spark, tables_dir)
    stopped_silver = pipeline.load_silver(store, lines, CUTOFF, RUN_TS)
    pipeline.load_date_dimension(store, stopped_silver)
    return pipeline.run_load(store, lines, CUTOFF, RUN_TS).fact
