"""Corpus preparation pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, including any extra columns regardless of
name, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.decontamination import find_contamination
from quayside.llm.frames import materialize, unique_column_name
from quayside.llm.near_duplicates import similarity_classes
from quayside.llm.piece_model import PieceModel
from quayside.llm.pieces import encode_pieces
from quayside.llm.quality import fit_quality
from quayside.llm.queries import DECISION_THRESHOLD, read_table
from quayside.llm.secret_examples import generate_synthetic_findings
from quayside.llm.secret_scan import fit_secret_scanner
from quayside.operators.keyset import KeySet
from quayside.operators.parallel import ensure_min_parallelism


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The classifier is trained on the labelled documents in ``sf_dir``. Duplicate rows are either
    all kept or all dropped.
    """
    model = fit_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    score_col = unique_column_name(docs, "score")
    scored_df = model.score(ensure_min_parallelism(docs, "doc_id"), score_col)
    return scored_df.filter(F.col(score_col) >= DECISION_THRESHOLD).drop(score_col)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Texts with no words never match and are kept. For duplicate IDs, the row whose text sorts
    first is used. Rows with a null ID are dropped because later steps cannot reference them.
    """
    docs = _deduplicate_by_id(docs)
    duplicates_df = similarity_classes(docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return KeySet(duplicates_df.select("doc_id"), "doc_id").remove_from(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Rows with the same ID are dropped together, and rows with a
    null ID are always dropped.
    """
    hits_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
        "n_hit > 0"
    )
    return KeySet(hits_df.select("doc_id"), "doc_id").remove_from(
        docs.dropna(subset="doc_id")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute ``n_chars``. Preserves all rows and nulls."""
    scanner = fit_secret_scanner(generate_synthetic_findings(spark))
    findings_col = unique_column_name(docs, "findings")
    redacted_df = scanner.redact(docs, path="source", output=findings_col).drop(
        findings_col
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless``, propagating nulls."""
    return encode_pieces(
        ensure_min_parallelism(docs, "doc_id"), PieceModel(), dropout=0.1
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null ID, shuffling full rows only for duplicate IDs."""
    valid_df = docs.dropna(subset="doc_id")
    dup_ids = KeySet(
        valid_df.groupBy("doc_id").count().filter("count > 1").drop("count"), "doc_id"
    )
    if not dup_ids.count:
        return valid_df
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    ranked_df = dup_ids.select_from(valid_df).withColumn(
        rank_col, F.row_number().over(window)
    )
    return dup_ids.remove_from(valid_df).union(
        ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)
    )
