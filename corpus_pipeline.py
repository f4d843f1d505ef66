"""A training corpus from raw documents, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``, works on all rows that the stage
before it kept, and returns a DataFrame.  ``run`` writes each stage's result
as Parquet to the shared checkpoint folder and reads it back for the next.
Rows with a NULL or empty text pass all filters except the quality
classifier, which scores them as empty documents; the mix leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import drop_leaking_documents
from ledgerline.llm.jaccard_join import drop_near_duplicates
from ledgerline.llm.line_dedup import remove_repeated_lines
from ledgerline.llm.mixture import mixed_documents
from ledgerline.llm.quality import fit_quality
from ledgerline.llm.queries import table
from ledgerline.session import materialize

#: Documents with a lower estimated share of good quality are rejected.
LEAST_QUALITY = 0.3


def _recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, made to fit the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    return model.score(docs, output="_quality").filter(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _recount(remove_repeated_lines(docs, counts=False))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaking_documents(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _recount(mixed_documents(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The finished training mix of the ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
