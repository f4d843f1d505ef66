"""The corpus operators applied to whole tables with production settings.

Each function takes ``(spark, tables_dir)`` and returns one full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chat_tree import pack_conversations, read_conversations
from ledgerline.llm.decontaminate import find_leaks
from ledgerline.llm.html_text import extract_text, learn_weights
from ledgerline.llm.line_dedup import remove_repeated_lines
from ledgerline.llm.mixture import mix_sources
from ledgerline.llm.neighbours import nearest_neighbours as find_neighbours
from ledgerline.llm.quality import fit_quality
from ledgerline.llm.resampling import draw_highest, importance_scores
from ledgerline.llm.toxicity import fit_toxicity
from ledgerline.llm.warc import base32_sha1, page_records, read_archives, write_archives
from ledgerline.llm.whitening import fit_whitening, identity_error
from ledgerline.session import materialize, work_area


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words repeat a benchmark passage, and a digest of the items concerned."""
    leaks = find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one, or the same one further up, already holds."""
    return remove_repeated_lines(table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mix_sources(table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def fold(parts: int):
    """Fold of a document: the checksum of its id as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    documents = table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, table(spark, tables_dir, "labels"), allowed=fold(3) != 1)
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return model.score(documents.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    documents = table(spark, tables_dir, "documents")
    model = fit_quality(documents, table(spark, tables_dir, "labels"), allowed=fold(5) != 0)
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    return model.score(documents.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return find_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and kind of every record."""
    folder = f"{work_area(spark, 'warc')}/archives"
    write_archives(page_records(table(spark, tables_dir, "pages"), date="2024-01-01T00:00:00Z"), folder)
    content = [F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")]
    records = materialize(read_archives(spark, folder).select("page_id", "record_type", "refers_to", *content), "warc-records")
    stored = records.filter("record_type = 'response'")
    original = stored.filter("page_id is not null").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    revisits = records.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(original, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return stored.select(columns).union(revisits.select(columns))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    pages = table(spark, tables_dir, "pages")
    text = extract_text(F.col("html"), learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight directions in which the vectors vary most, scaled to variance 1."""
    embeddings = table(spark, tables_dir, "embeddings")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(embeddings, 8)
    if fit is None:
        return spark.createDataFrame([], schema)
    whitened = materialize(fit.apply(embeddings), "whitened")
    error = identity_error(whitened, len(fit.explained))
    explained = F.array(*[F.lit(share) for share in fit.explained])
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """All conversations packed for training and read back: size and digests of each, and of what is learned from it."""
    read = read_conversations(pack_conversations(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    # NULL entries, turns that are not learned, are skipped.
    learned = F.array_join(F.transform("turns", lambda t: t["learned"]), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"),
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark, with their ranks."""
    scored = importance_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return draw_highest(scored, percent=25).select("doc_id", "n_features", "weight", "score", "rank")
