"""Data-quality checks.  Each returns a DataFrame of counts, so results can
be stored, compared over time or asserted on."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import unreadable
from ledgerline.operators.dedup import null_safe_match
from ledgerline.operators.summary import splittable
from ledgerline.plans.star import Star
from ledgerline.schemas import ORDER_KEY
from ledgerline.sources.bronze import TYPED_FIELDS, source_file_name, typed_field


#: Parts of a table that are compared by digest; at most so many numbers reach the driver.
DIGEST_BUCKETS = 4096


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """``measure, value``: the row count of each named DataFrame."""
    parts = [df.agg(F.lit(name).alias("measure"), F.count(F.lit(1)).alias("value")) for name, df in layers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_date_keys(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Fact rows without a ``DateKey`` and the Silver order date of the same
    key (NULL when the line had no readable date).

    Every fact row is built from exactly one Silver row with the same key,
    so an inner join keeps each of them; unlike a left join it lets adaptive
    execution broadcast whichever side turns out small."""
    missing = fact.filter(F.col("DateKey").isNull()).select(*ORDER_KEY)
    dates = silver.select(*[F.col(k).alias(f"_s_{k}") for k in ORDER_KEY], F.col("OrderDate").alias("silver_order_date"))
    return missing.join(dates, null_safe_match(ORDER_KEY, "_s_"), "inner").select(*ORDER_KEY, "silver_order_date")


def date_key_unique(dim: DataFrame) -> DataFrame:
    """``rows, distinct_keys, passed``: DateKey must identify the rows; NULL
    counts as one value.  The check reports and does not repair."""
    null_as_value = F.max(F.when(F.col("DateKey").isNull(), 1).otherwise(0))
    counts = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("DateKey") + null_as_value).cast("long").alias("distinct_keys"),
    )
    return counts.select(
        "rows", F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("long").alias("distinct_keys")
    ).withColumn("passed", F.col("rows") == F.col("distinct_keys"))


def distinct_with_nulls(df: DataFrame, col: str) -> DataFrame:
    """``distinct_dates, null_dates`` style counts for one column: distinct
    values with NULL as one value, and rows where it is NULL."""
    is_null = F.col(col).isNull()
    return df.agg(
        (F.count_distinct(col) + F.max(F.when(is_null, 1).otherwise(0))).cast("long").alias("distinct_values"),
        F.count_if(is_null).cast("long").alias("null_values"),
    ).select(F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), F.coalesce("null_values", F.lit(0)).alias("null_values"))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``column_name, nulls, rows``: NULLs per column in one scan, then
    unpivoted to one row per column."""
    cols = list(cols or df.columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return wide.select(F.explode(pairs).alias("p"), "_rows").select(
        "p.column_name", F.col("p.nulls").cast("long").alias("nulls"), F.col("_rows").cast("long").alias("rows")
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Keys occurring in two or more rows (NULL equal to NULL), with
    ``occurrences``.  Partial aggregation keeps a hot key cheap."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def orphan_keys(star: Star) -> DataFrame:
    """Per relationship: fact rows whose key is NULL (``null_keys``) or points
    to no dimension row (``unmatched``), and ``fact_rows``."""
    relationships = [("customer", "CustomerID", star.customer), ("product", "ProductID", star.product), ("date", "DateKey", star.date)]
    marked = star.fact.select("CustomerID", "ProductID", "DateKey")
    for name, key, dim in relationships:
        keys = dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(f"_hit_{name}", F.lit(True))
        marked = marked.join(splittable(keys), key, "left")
    counts = marked.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.count_if(F.col(key).isNull()).alias(f"null_{name}") for name, key, _ in relationships],
        *[
            F.count_if(F.col(key).isNotNull() & F.col(f"_hit_{name}").isNull()).alias(f"miss_{name}")
            for name, key, _ in relationships
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("relationship"),
                F.col(f"null_{name}").cast("long").alias("null_keys"),
                F.col(f"miss_{name}").cast("long").alias("unmatched"),
            )
            for name, _, _ in relationships
        ]
    )
    return counts.select(F.explode(rows).alias("r"), "fact_rows").select("r.*", F.col("fact_rows").cast("long"))


def bad_value_flags(raw: DataFrame) -> DataFrame:
    """Add ``bad``: some typed field holds non-empty text that did not parse."""
    checks = [unreadable(F.col(c), typed_field(c)) for c in TYPED_FIELDS]
    bad = checks[0]
    for check in checks[1:]:
        bad = bad | check
    return raw.withColumn("bad", bad)


def with_problems(raw: DataFrame) -> DataFrame:
    """Add ``problems``: for every field at fault ``column_name``, ``problem``
    ('missing' for an empty part of the order key, 'unreadable' for text that
    does not parse) and ``value``, the text as delivered.  Empty for a good
    line."""
    fields = [*ORDER_KEY, *[c for c in TYPED_FIELDS if c not in ORDER_KEY]]

    def check(name: str):
        text = F.col(name)
        empty = text.isNull() | (text == "")
        problem = F.when(unreadable(text, typed_field(name)), "unreadable") if name in TYPED_FIELDS else F.lit(None).cast("string")
        if name in ORDER_KEY:
            problem = F.when(empty, "missing").otherwise(problem)
        return F.struct(F.lit(name).alias("column_name"), problem.alias("problem"), F.when(~empty, text).alias("value"))

    return raw.withColumn("problems", F.filter(F.array(*[check(name) for name in fields]), lambda p: p["problem"].isNotNull()))


def malformed_rows(raw: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: ``rows``, ``bad_rows`` (a value the schema cannot read) and
    ``null_key_rows`` (no order number or no readable line number)."""
    flagged = bad_value_flags(raw)
    null_key = F.col("SalesOrderNumber").isNull() | (F.col("SalesOrderNumber") == "") | typed_field("SalesOrderLineNumber").isNull()
    return flagged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bad")).alias("bad_rows"),
        F.count_if(null_key).alias("null_key_rows"),
    )


def malformed_lines(lines: DataFrame, files: DataFrame, width: int = 9) -> DataFrame:
    """Per landed file of ``files`` (``file_name``), also one without data lines: ``lines``, ``wrong_width`` (field count is not
    ``width``) and ``bad_values`` (lines of at least ``width`` fields with an
    unreadable value).  A line can count in both."""
    counts = bad_value_flags(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("fields") != width).alias("wrong_width"),
        F.count_if((F.col("fields") >= width) & F.col("bad")).alias("bad_values"),
    )
    return files.select("file_name").join(counts, "file_name", "left").na.fill(0)


def rerun_diff(before: DataFrame, after: DataFrame, ignore: Sequence[str] = ("ModifiedTS",)) -> DataFrame:
    """``only_before, only_after``: rows of each side missing from the other,
    compared as multisets over all columns except ``ignore``.

    Digests tell first which buckets of rows differ; only those are shuffled
    and compared."""
    cols = [c for c in before.columns if c not in ignore]
    before, after = before.select(*cols), after.select(*cols)
    differ = F.pmod(F.xxhash64(*cols), F.lit(DIGEST_BUCKETS)).isin(differing_buckets(before, after))
    return multiset_difference(before.filter(differ), after.filter(differ))


def differing_buckets(before: DataFrame, after: DataFrame) -> list[int]:
    """Hash buckets in which the two tables hold different rows.

    A bucket's digest is the number of its rows and the sum of their hashes,
    so neither order nor partitioning matters, and each task sends one row
    per bucket."""
    signed = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    hashed = signed.select("_side", F.xxhash64(*before.columns).alias("_hash"))
    # Halves of the hashes, whose sums stay within a long.
    halves = [F.lit(1), F.col("_hash").bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned("_hash", 32)]
    digests = hashed.groupBy(F.pmod("_hash", F.lit(DIGEST_BUCKETS)).alias("bucket")).agg(*[F.sum(F.col("_side") * half).alias(f"d{i}") for i, half in enumerate(halves)])
    return [r["bucket"] for r in digests.filter("d0 != 0 or d1 != 0 or d2 != 0").collect()]


def multiset_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row, ``only_before, only_after``, in a single shuffle: rows are
    grouped by all columns and each group's copies on both sides counted."""
    tagged = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    per_row = tagged.groupBy(*before.columns).agg(
        F.count_if(F.col("_side") < 0).alias("_b"), F.count_if(F.col("_side") > 0).alias("_a")
    )
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).cast("long").alias("only_before"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).cast("long").alias("only_after"),
    )


def changed_values(before: DataFrame, after: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """One row, ``changed``: keys held by both tables whose ``col`` differs.
    Both tables hold a key once; only the keys and ``col`` are shuffled."""
    sides = before.select(*keys, F.lit(0).alias("_side"), F.col(col).alias("_value")).unionByName(after.select(*keys, F.lit(1).alias("_side"), F.col(col).alias("_value")))
    value = lambda side: F.max(F.when(F.col("_side") == side, F.col("_value")))
    per_key = sides.groupBy(*keys).agg((F.max("_side") - F.min("_side")).alias("_both"), value(0).alias("_before"), value(1).alias("_after"))
    return per_key.agg(F.count_if((F.col("_both") == 1) & ~F.col("_before").eqNullSafe(F.col("_after"))).alias("changed"))


def malformed_csv_rows(spark, glob: str, header: bool = True) -> DataFrame:
    """Per CSV file read by Spark's reader: ``rows``, ``wrong_width`` (lines
    the reader marks corrupt because their field count does not fit the
    nine-field schema) and ``bad_values`` (an unreadable typed value).

    Spark refuses a query that reads only the corrupt-record column of a
    file scan, so the parsed rows are written once before they are counted.
    """
    from pyspark.sql import types as T

    from ledgerline.schemas import ORDER_FIELDS
    from ledgerline.session import materialize

    corrupt = "_corrupt_record"
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ORDER_FIELDS] + [T.StructField(corrupt, T.StringType())])
    parsed = (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(glob)
        .withColumn("file_name", source_file_name())
    )
    flagged = bad_value_flags(materialize(parsed, "csv_rows"))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(corrupt).isNotNull()).alias("wrong_width"),
        F.count_if(F.col("bad")).alias("bad_values"),
    )
