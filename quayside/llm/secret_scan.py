"""Secret detection and redaction using high-recall rules and a random forest false-positive filter.

The forest is trained with MLlib and its nodes are loaded into arrays, so detection, scoring and
redaction run in a single pass over the texts, with no shuffle and no table of secret values.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import Columns, map_chunks, with_computed_columns
from quayside.llm.secret_candidates import (
    DICTIONARY,
    extract_features,
    find_candidates,
    extract_context,
    rows_with_candidates,
)
from quayside.workspace import materialize, new_shared_path

REDACTED = "[REDACTED]"
_FINDING_COLUMNS = ("before", "value", "after", "path")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. Leaf nodes have ``feature`` set to -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class fraction of each sample's leaf, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            children = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
            nodes = np.where(is_internal, children, nodes)
        return self.share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretScanner:
    """A trained forest and the dictionary used to extract its features."""

    forest: Forest
    dictionary: Collection[str]

    def redact(
        self,
        documents: DataFrame,
        path: str | None = None,
        threshold: float = 0.5,
        output: str = "findings",
    ) -> DataFrame:
        """Replace secrets in ``text`` with ``REDACTED`` and add the column ``output``.

        ``output`` lists every candidate: ``start`` and ``end`` as code point offsets into the
        input, the rule's ``kind``, the forest's ``score``, and ``is_secret`` (whether the score is
        at least ``threshold``). ``path`` names the column holding each text's source path.

        Null or empty text is unchanged and has no findings, a null path is treated as empty, and
        duplicate rows get identical results. Other columns pass through, except one named ``output``.
        """

        def redact_chunk(chunk: pa.RecordBatch) -> Columns:
            texts = {
                row: chunk["text"][row].as_py()
                for row in rows_with_candidates(chunk["text"])
            }
            paths = chunk[path].to_pylist() if path else [None] * chunk.num_rows
            candidates = [
                (row, match)
                for row, text in texts.items()
                for match in find_candidates(text)
            ]
            features = [
                extract_features(
                    *extract_context(texts[row], match),
                    paths[row] or "",
                    self.dictionary,
                )
                for row, match in candidates
            ]
            findings = [[] for _ in range(chunk.num_rows)]
            for (row, match), score in zip(
                candidates, self.forest.probabilities(np.array(features))
            ):
                findings[row].append((*match, score, bool(score >= threshold)))
            secret_spans = [
                [match[:2] for match in row_findings if match[-1]]
                for row_findings in findings
            ]
            redacted = [
                _redact_spans(texts[row], spans) if spans else None
                for row, spans in enumerate(secret_spans)
            ]
            text = pa.array(redacted, chunk["text"].type).fill_null(chunk["text"])
            return [text, findings]

        finding_type = "struct<start: int, end: int, kind: string, score: double, is_secret: boolean>"
        return with_computed_columns(
            documents, redact_chunk, f"text string, {output} array<{finding_type}>"
        )


def fit_secret_scanner(
    findings: DataFrame,
    dictionary: Collection[str] = DICTIONARY,
    num_trees: int = 32,
    max_depth: int = 10,
    seed: int = 0,
) -> SecretScanner:
    """Train the random forest on all labelled ``findings``.

    Expects the columns ``value``, ``before`` and ``after`` (its context), ``path`` and ``is_secret``.
    Null strings are treated as empty, and unlabelled findings are ignored. If either class is
    missing, training is skipped and the scanner classifies every candidate as a secret.
    """

    def featurize_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = zip(
            *(chunk[name].fill_null("").to_pylist() for name in _FINDING_COLUMNS)
        )
        return [
            [extract_features(*row, dictionary) for row in rows],
            chunk["is_secret"],
        ]

    labelled_df = findings.filter(F.col("is_secret").isNotNull()).select(
        *_FINDING_COLUMNS, "is_secret"
    )
    features_df = map_chunks(
        labelled_df, featurize_chunk, "features array<double>, label double", by="value"
    )
    train_df = materialize(
        features_df.withColumn("features", array_to_vector("features"))
    )
    if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        fallback_forest = Forest(
            *(np.array([value]) for value in (0, -1, 0.0, 0, 0, 1.0))
        )
        return SecretScanner(fallback_forest, dictionary)
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    ).fit(train_df)
    return SecretScanner(_read_forest(findings.sparkSession, model), dictionary)


def _read_forest(spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
    """Save the MLlib model and collect its nodes. Tree count and depth bound the collected size."""
    model_path = new_shared_path(spark, "forest")
    model.save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes_df = model_df.orderBy("treeID", "id").selectExpr(
        "id",
        "split.featureIndex",
        "zeroifnull(get(split.leftCategoriesOrThreshold, 0))",
        "leftChild",
        "rightChild",
        "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]))",
    )
    node_id, feature, threshold, left, right, positive_rate = (
        col.to_numpy() for col in nodes_df.toArrow()
    )
    root = np.arange(len(node_id)) - node_id
    return Forest(
        np.unique(root), feature, threshold, root + left, root + right, positive_rate
    )


def _redact_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return REDACTED.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
