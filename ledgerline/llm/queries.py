"""Training-data jobs over a folder of Parquet tables; each takes (spark, folder) and returns rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import contaminated
from ledgerline.llm.language import fit_language, predict_language
from ledgerline.llm.lexical import ranked_documents
from ledgerline.llm.licenses import scan_licenses
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.pages import main_text
from ledgerline.llm.quality import BAR, fit_quality, quality_score
from ledgerline.llm.shared import held_out
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.topk import top_k
from ledgerline.llm.toxicity import fit_toxicity, toxicity_score
from ledgerline.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from ledgerline.llm.vector_copies import near_copies
from ledgerline.session import shared_work_root

TOXIC = 0.5
URL_RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    shared_work_root(spark)  # so that there is a folder for checkpoints
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document, with sources weighted 5, 2, 1 in turn."""
    return mix_sources(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = _table(spark, folder, "documents")
    model = fit_language(docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id")))
    found = docs.select("doc_id", predict_language(model, F.col("text")).alias("_found"))
    return found.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("_found.lang").alias("lang_pred"),
        F.col("_found.score").alias("score"),
        F.col("_found.rejected").alias("rejected"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; predicted is 1 for those that clear the bar."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= BAR).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; predicted is 1 from one half on."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id among its near copies."""
    return near_duplicates(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copy of a test item, exact or edited, with the item and the score."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with how much of the notice is there and where."""
    return scan_licenses(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its url: the listed rules first, then its host's reputation."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def vector_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every vector has, and which vector stands for its group."""
    return near_copies(_table(spark, folder, "embeddings"))


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that rank highest for each test item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
