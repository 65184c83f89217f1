"""Byte-level BPE: texts to token ids and back.

The tokenizers library sees each piece of a text as one character per byte.
Decoding reverses that table over the joined bytes of all tokens, so a
character whose bytes were split over tokens comes back whole.

A null text counts as empty and has no tokens.  Repeated rows are each encoded.
Only the id and text columns are read; other columns never clash with results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import id_lists, text_slices
from marketframe.llm.subwords import byte_level_encoder, read_vocabulary


def encode(
    documents: DataFrame,
    rank_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    offsets: bool = False,
) -> DataFrame:
    """``doc_id, token_ids`` per row, for whole texts.

    With ``offsets``, ``token_ends`` gives the byte of the text's UTF-8 form
    at which each token ends; a token starts where the one before it ends.
    """
    source = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")
    )
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary.value)
        for part in text_slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            columns = {"doc_id": part.column("doc_id")}
            if offsets:
                rows = [encoder.tokens(text) for text in texts]
                columns["token_ids"] = pa.array(
                    [[token[0] for token in row] for row in rows], pa.list_(pa.int32())
                )
                columns["token_ends"] = pa.array(
                    [[token[2] for token in row] for row in rows], pa.list_(pa.int32())
                )
            else:
                rows = [np.array(encoder.encode(text), dtype=np.int32) for text in texts]
                columns["token_ids"] = id_lists(
                    np.concatenate(rows), [len(row) for row in rows], pa.int32()
                )
            yield pa.RecordBatch.from_pydict(columns)

    kind = source.schema["doc_id"].dataType.simpleString()
    ends = ", token_ends array<int>" if offsets else ""
    return source.mapInArrow(run, f"doc_id {kind}, token_ids array<int>{ends}")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` with the bytes that the ids stand for.

    The bytes are those of the encoded text.  Ids cut from the middle of a
    text may start or end inside a character, so bytes are returned, not text.
    """
    source = encoded.select("doc_id", "token_ids")
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = [encoder.decode(ids or []) for ids in part.column("token_ids").to_pylist()]
                columns = [*part.columns, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "decoded"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded binary")


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, token_ids, decoded`` per row: :func:`encode` and :func:`decode` in one pass.

    Every task then needs one Python process instead of two.
    """
    source = documents.select("doc_id", F.col("text").cast("string"))
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(vocabulary.value)
        for part in text_slices(batches):
            rows, texts = [], []
            for text in part.column("text").to_pylist():
                ids = encoder.encode(text or "")
                rows.append(np.array(ids, dtype=np.int32))
                texts.append(encoder.decode(ids))
            ids = id_lists(np.concatenate(rows), [len(row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), ids, pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"]
            )

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded binary")


def round_trip_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: token count, digest of its ids and digest of the decoded bytes."""
    return round_trip(documents, rank_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
