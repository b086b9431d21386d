"""Predefined corpus jobs; each takes a SparkSession and the input table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.capture_index import merge_index
from quayside.llm.decontamination import find_contamination
from quayside.llm.examples import assign_fold
from quayside.llm.near_duplicates import similarity_classes
from quayside.llm.piece_model import PieceModel
from quayside.llm.pieces import encode_pieces
from quayside.llm.quality import fit_quality
from quayside.llm.repeated_spans import remove_repeated_spans
from quayside.llm.secret_examples import generate_synthetic_findings
from quayside.llm.secret_scan import fit_secret_scanner
from quayside.llm.top_k import quantise_vector, top_k_inner_products
from quayside.llm.toxicity import fit_toxicity
from quayside.llm.warc import read_archives, write_archives
from quayside.operators.parallel import ensure_min_parallelism
from quayside.workspace import new_shared_path

# Minimum score at which a document is classified as good (quality) or toxic (toxicity).
DECISION_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each capture with its index line."""
    archive_dir = new_shared_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return merge_index(read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "shard",
        "line",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classified secret candidates and the digest of its redacted text."""
    scanner = fit_secret_scanner(generate_synthetic_findings(spark))
    return scanner.redact(_read_texts(spark, data_dir, "source"), path="source").select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(F.array_remove("findings.is_secret", False))
        .cast("long")
        .alias("n_secrets"),
        "findings",
        F.sha2("text", 256).alias("redacted_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th vector, quantised to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out."""
    texts = _read_texts(spark, data_dir)
    held_out = assign_fold(4) == 2
    model = fit_toxicity(texts, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(model.score(texts), held_out)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents; return word counts and the text digest."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=50
    )
    kept_sha256 = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster by Jaccard similarity."""
    return similarity_classes(
        read_table(spark, data_dir, "documents"), shingle=5, threshold=0.8
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids with 10% BPE-dropout and check that it round-trips."""
    return encode_pieces(_read_texts(spark, data_dir), PieceModel(), dropout=0.1).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out."""
    texts = _read_texts(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = fit_quality(texts, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(model.score(texts), held_out)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", *more)
    return ensure_min_parallelism(documents, "doc_id")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
