"""DataFrame transforms for SentencePiece encoding (with BPE-dropout) and decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import mix64, pair_hashes
from quayside.llm.frames import Columns, with_computed_columns
from quayside.llm.piece_model import PieceModel


def encode_pieces(
    documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the text).

    Each candidate merge is skipped with probability ``dropout``. The result depends only on
    ``seed``, ``doc_id`` and the text, so use a new seed for each epoch. Without dropout the ids
    match the SentencePiece library, except that a literal U+2581 uses byte fallback because it
    would otherwise decode to a space. No shuffle is required.

    Null text yields null ids and a null count, and empty text yields no ids; both are lossless.
    A null ``doc_id`` is hashed as 0, and duplicate rows get identical token ids. Other columns
    pass through unless their names collide with the output columns.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("Dropout is a probability.")

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        doc_ids = (
            chunk["doc_id"].cast(pa.int64()).fill_null(0).to_numpy().view(np.uint64)
        )
        keys = pair_hashes(mix64(doc_ids), np.uint64(seed % 2**64))
        ids = model.encode(chunk["text"], keys, dropout)
        lossless = [
            decoded.equals(text)
            for decoded, text in zip(model.decode(ids), chunk["text"])
        ]
        return [ids, ids.value_lengths(), lossless]

    schema = "token_ids array<int>, n_tokens long, lossless boolean"
    return with_computed_columns(documents, encode_chunk, schema)


def decode_pieces(
    encoded: DataFrame, model: PieceModel, output: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` into the text column ``output``; a null array yields null.

    Control ids, null elements and out-of-vocabulary ids are skipped, and invalid UTF-8 bytes
    decode to U+FFFD. Other columns pass through, except one named ``output``.
    """

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        return [model.decode(chunk["token_ids"])]

    return with_computed_columns(
        encoded, decode_chunk, f"{output} string", by="token_ids"
    )
