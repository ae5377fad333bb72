"""Corpus reports: one function per report, each taking ``(spark, root)``.

``root`` is the folder holding the stored tables (``<root>/<name>.parquet``); every report
runs its operator over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import centroids, contamination, language, lattice, near_duplicates, order_minhash, overlap_join, passages, tokens, urls, warc, whitening
from gridlake.sources.tables import read_table


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    return tokens.token_counts(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words it shares with benchmark items, and the verdict."""
    return contamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that occur earlier in the corpus, and the bytes removed."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return passages.without_repeats(docs, removed_bytes="removed_bytes")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding gives its text back."""
    return lattice.segmentation_report(read_table(spark, root, "documents"), lattice.default_vocabulary())


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record reads after all pages were written to WARC archives."""
    found = warc.archive_round_trip(read_table(spark, root, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they are."""
    return order_minhash.edit_report(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page lets it into the corpus, by rule or by learned path template."""
    return urls.judged_urls(read_table(spark, root, "pages"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with a digest of the cluster's centroid."""
    found = centroids.clusters(read_table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight principal components of all, scaled to variance 1."""
    return whitening.whitened(read_table(spark, root, "embeddings"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of documents with overlapping word n-grams that each document belongs to."""
    return overlap_join.overlap_groups(read_table(spark, root, "documents"))
