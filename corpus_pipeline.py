"""Prepare the stored documents for training a language model, stage by stage.

Each stage takes the documents that the one before it kept and returns those it keeps,
with the columns of the documents table; the last returns their tokens. Between stages
the documents are written as Parquet and read again, so a stage never repeats earlier
work and a lost executor costs its own tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import contamination, language, lattice, near_duplicates, passages
from gridlake.llm.frames import free_name, run_folder
from gridlake.sources.tables import read_table

#: A longer text of which a smaller share of n-grams belongs to any learned language is rejected.
LEAST_SCORE, SCORED_CHARS = 0.2, 40
#: The same for shorter texts, whose few n-grams tell less.
LEAST_SHORT_SCORE = 0.05
SHINGLE_WORDS, LEAST_PERCENT = 5, 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the corpus languages; those without letters or in no such language go."""
    found, score = free_name(docs, "found"), free_name(docs, "score")
    scored = language.with_language(docs, language.fit(docs), found, score)
    known = F.col(score) >= F.when(F.length("text") < SCORED_CHARS, LEAST_SHORT_SCORE).otherwise(LEAST_SCORE)
    return scored.where((F.col(found) != language.UNKNOWN) & known).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occur earlier; those with nothing else go."""
    removed = free_name(docs, "removed")
    found = passages.without_repeats(docs, removed_bytes=removed)
    changed = F.col(removed) > 0
    found = found.where(~changed | F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the least doc_id; rows with equal doc_id and text count once."""
    docs = docs.dropDuplicates(["doc_id", "text"])
    found = near_duplicates.near_duplicates(docs, shingle=SHINGLE_WORDS, percent=LEAST_PERCENT)
    return docs.join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that benchmark passages don't spoil."""
    return contamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of each document, checked to decode to its text: doc_id, n_pieces, pieces, lossless."""
    return lattice.segmentation_report(docs, lattice.default_vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", remove_repeated_passages),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_documents),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``."""
    folder = run_folder(spark, "pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
