"""From raw documents to a training mix: clean, deduplicate, decontaminate, then weigh the sources.

Each stage takes (spark, docs, folder) and returns the documents it keeps. `folder` holds the tables
that models and tests come from. run() writes every stage's result to the shared checkpoint folder
and reads it again, so a stage starts from files and never repeats the work before it.

Documents may have no doc_id or share one, so the first stage numbers the rows that it keeps. Later
stages find their rows again by that number, and the last one drops it. The number's column has a name that
the documents don't use and is known by its metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import contaminated
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.quality import BAR, fit_quality, quality_score
from ledgerline.llm.queries import TOXIC
from ledgerline.llm.simhash import near_duplicates
from ledgerline.llm.toxicity import fit_toxicity, toxicity_score
from ledgerline.session import new_run_folder

ROW_MARK = "corpus_row"


def free_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_number(docs: DataFrame) -> DataFrame:
    """The documents with a number each, which holds once they are written."""
    number = F.monotonically_increasing_id().alias(free_name(docs, "_row"), metadata={ROW_MARK: True})
    return docs.select("*", number)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number each, and the name of its column; an earlier stage's number is kept."""
    found = [f.name for f in docs.schema if f.metadata.get(ROW_MARK)]
    if found:
        return docs, found[0]
    docs = with_number(docs).checkpoint()
    return docs, docs.columns[-1]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_number(docs.where(toxicity_score(model, F.col("text")) < TOXIC))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score clears the bar."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= BAR)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, if any has one."""
    docs, row = numbered(docs)
    groups = near_duplicates(docs, row).join(docs.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    kept = groups.groupBy("component_id").agg(first[row].alias(row)).select(row)
    return docs.join(kept, row, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item."""
    docs, row = numbered(docs)
    leaks = contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), row).select(row)
    return docs.join(leaks, row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes; `passes` says how often it repeats each.

    Where the documents have a column of that name, it is called `passes_`.
    """
    docs, row = numbered(docs)
    taken = mix_sources(docs, row, drawn_by="doc_id").where(F.col("passes") > 0)
    return docs.join(taken.select(row, F.col("passes").alias(free_name(docs, "passes"))), row).drop(row)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
