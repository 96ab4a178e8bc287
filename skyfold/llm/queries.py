"""The text operators on a folder of tables, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import language, quality_rules
from skyfold.llm.licences import licence_statements
from skyfold.llm.main_text import main_text
from skyfold.llm.mixing import mixed
from skyfold.llm.nearest import nearest_vectors
from skyfold.llm.packing import packed
from skyfold.llm.periodic_runs import periodic_runs
from skyfold.llm.personal_data import personal_data
from skyfold.llm.phrases import phrases
from skyfold.llm.similar_texts import similar_groups


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document, without the list of single places."""
    return licence_statements(table(spark, folder, "documents")).drop("found")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: which document comes in which block, and how often."""
    return mixed(table(spark, folder, "documents").select("doc_id", "text", "source")).select("doc.doc_id", "doc.source", "tokens", "pass", "block", "weight")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of rules learned from the labelled documents."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.learn(docs, table(spark, folder, "labels"))
    counted = docs.select("doc_id", quality_rules.statistics("text").alias("counts"))
    return counted.select(
        "doc_id", *(f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        quality_rules.base_failed(F.col("counts")).alias("base_failed"), quality_rules.kept(rules, F.col("counts")).alias("kept"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_groups(table(spark, folder, "documents"))


def held_out() -> Column:
    """A fixed quarter of all documents, which language models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model learned from those not held out."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), model.identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies, with a checksum in place of its ids."""
    pieces = packed(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(pages).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


#: Kinds of personal data that are counted and summed up on their own.
MAIN_KINDS = ("email", "ip", "card", "phone")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, with counts of the main kinds and a checksum of their places."""

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = personal_data(table(spark, folder, "documents"))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in MAIN_KINDS),
        F.sha2(places(of(*MAIN_KINDS)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases(table(spark, folder, "documents"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its most repetitive one, and checksums of all runs and of the text without them."""
    runs = F.col("runs")
    # Runs come by start and period, so among equals the first stays.
    most = F.aggregate(runs, F.get(runs, 0), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("most", most)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.call_function("div", F.col("most.length") * 1000, F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
