"""Ready-to-run jobs over a folder of Parquet tables: ``documents``, ``benchmark``, ``pages``, ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressline.llm import (
    decontaminate,
    filter_audit,
    language_id,
    lattice_likelihood,
    longest_match,
    quality_rules,
    ranked_search,
    sentence_pieces,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
    warc,
)
from pressline.session import run_dir
from pressline.sources.tables import read_table


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether that is too much."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read_table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum in them."""
    path = run_dir(spark, "token-files") + "/tokens"
    token_files.write_tokens(read_table(spark, folder, "documents"), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report what is left of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = substring_dedup.remove_repeats(docs)
    spaces = F.lit(quality_rules.SPACES)
    kept = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), spaces), quality_rules.SPACE_RUN, " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents in pieces, decode them again with a checksum of the text that came back."""
    docs = read_table(spark, folder, "documents")
    decoded = sentence_pieces.encode_pieces(docs, decoded=True)
    return decoded.select(
        "doc_id", "n_pieces", "pieces", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document."""
    return longest_match.count_tokens(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the two thirds that are not held out."""
    docs = read_table(spark, folder, "documents")
    known = docs.filter(_fold(3) != 1)
    found = language_id.identify(docs, language_id.train(known))
    return language_id.mark_rejected(found, known).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected"
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back and report each page's record."""
    path = run_dir(spark, "page-archive") + "/warc"
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of each document, by its own rules and by its host's."""
    return quality_rules.assess(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the four fifths of the labels not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(_fold(5) != 0)
    scored = toxicity.score(docs, toxicity.train(docs.filter(_fold(5) != 0), labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove, overlap in and cost, for every order and every language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document, learned from the four fifths that are not held out."""
    scored = lattice_likelihood.score_texts(read_table(spark, folder, "documents"), _fold(5) != 1)
    return scored.withColumn("held_out", F.coalesce(_fold(5) == 1, F.lit(False)))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
