"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

LONG_TEXT = " ".join(f"w{i % 9973}x{i % 101}" for i in range(120_000))

EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Één twee \x00 三 😀 ▁ <s>"),
    (9006, "the same row comes twice in this small corpus"),
    (9006, "the same row comes twice in this small corpus"),
    (9007, "one id stands for two different texts"),
    (9007, "the same row comes twice in this small corpus"),
    (None, "the same row comes twice in this small corpus"),
    (None, None),
    (-5, "a negative id is smaller than all others"),
    (9008, "a negative id is smaller than all others"),
]


def make_documents_df(
    spark: SparkSession, rows: Rows, *conflicting_cols: str
) -> DataFrame:
    """Build a multi-partition DataFrame with a dummy column for each of `conflicting_cols`."""
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        3
    )
    return documents_df.select(
        "*", *(F.lit("clash").alias(name) for name in conflicting_cols)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_near_duplicates(
    seed: int, num_docs: int, vocab_size: int, max_words: int
) -> Rows:
    """Generate random documents, most derived from an earlier one by a few edits or a splice."""
    rng, texts = random.Random(seed), []

    def sample_words(num_words: int) -> list[str]:
        return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]

    for _ in range(num_docs):
        words = sample_words(rng.randrange(max_words))
        if texts and rng.random() < 0.75:
            words = list(rng.choice(texts))
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = sample_words(rng.randrange(3))
            if rng.random() < 0.2:
                words = words[len(words) // 3 :] + rng.choice(texts)[: max_words // 2]
        texts.append(words)
    ids = rng.sample(range(5000), num_docs)
    return [
        (doc_id, rng.choice(" \n\t").join(words)) for doc_id, words in zip(ids, texts)
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
