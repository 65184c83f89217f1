"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds one group of files per shard, shards and documents in ascending
id order:

* ``NAME.ids``: token ids, unsigned little-endian, 2 bytes if the vocabulary
  fits and 4 otherwise
* ``NAME.ends``: per document, the 64-bit count of ids up to its end
* ``NAME.docs``: per document, its 64-bit id

The ids of all earlier shards are counted by prefix sums over the shards, so
shards are written side by side.  The folder must be one path on every machine
(a shared mount), because memory maps need a file system.

A null text has only its end id.  Rows that share an id keep the order of their
texts.  A null id sorts first and is read back as null.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices
from marketframe.llm.subwords import read_vocabulary, word_encoder

NO_ID = np.iinfo(np.int64).min
READ_IDS = 1 << 20


@dataclass(frozen=True)
class TokenFiles:
    """What a reader needs: the folder, the width of an id, and each shard's base."""

    folder: str
    id_type: str
    shards: tuple[tuple[str, int], ...]


def mounted_path(folder: str) -> str:
    """The local form of a folder on a shared mount."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted folder, not {folder}")
    return parts.path


def write(
    documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1
) -> TokenFiles:
    """Encode ``doc_id, text`` and write the corpus below ``folder``.

    Each shard is written under a name of its own attempt and then renamed, so
    a task that runs twice leaves one whole shard.
    """
    path = mounted_path(folder)
    content = read_vocabulary(tokenizer_file)
    id_type = "<u2" if max(word_encoder(content).vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
    vocabulary = documents.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        attempt, name, first, total = f".{uuid.uuid4().hex}", None, None, 0
        for part in text_slices(batches):
            keys = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy()
            ids, counts = encoder.encode(part.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype(id_type)
            ends = total + np.cumsum(counts + 1, dtype="<i8")
            if name is None:
                os.makedirs(path, exist_ok=True)
                first = int(keys[0])
                name = f"{path}/{first - NO_ID:020d}"
            for kind, values in (("ids", ids), ("ends", ends), ("docs", keys)):
                with open(f"{name}{attempt}.{kind}", "ab") as out:
                    out.write(values.tobytes())
            total = int(ends[-1])
        if name is not None:
            for kind in ("ids", "ends", "docs"):
                os.replace(f"{name}{attempt}.{kind}", f"{name}.{kind}")
            yield pa.RecordBatch.from_pydict(
                {"name": [os.path.basename(name)], "ids": pa.array([total], pa.int64())}
            )

    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = sorted(tuple(row) for row in ordered.mapInArrow(run, "name string, ids long").collect())
    bases = accumulate((count for _, count in shards), initial=0)
    return TokenFiles(path, id_type, tuple((name, base) for (name, _), base in zip(shards, bases)))


def read(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """``doc_id, start, n_tokens, token_bytes`` per document, from the files.

    ``start`` counts the ids of all documents before it.  ``token_bytes`` holds
    the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                yield from _read_shard(files, *files.shards[shard])

    schema = "doc_id long, start long, n_tokens long, token_bytes binary"
    count = len(files.shards)
    return spark.range(0, count, 1, max(count, 1)).mapInArrow(run, schema)


def _read_shard(files: TokenFiles, name: str, base: int) -> Iterator[pa.RecordBatch]:
    path = f"{files.folder}/{name}"
    ids = np.memmap(f"{path}.ids", dtype=files.id_type, mode="r")
    ends = np.memmap(f"{path}.ends", dtype="<i8", mode="r")
    docs = np.memmap(f"{path}.docs", dtype="<i8", mode="r")
    row = 0
    while row < len(ends):
        start = int(ends[row - 1]) if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, start + READ_IDS, side="right")))
        cuts = np.concatenate([[start], ends[row:stop]])
        data = ids[start : int(cuts[-1])].astype("<u4").tobytes()
        offsets = ((cuts - start) * 4).astype(np.int32)
        keys = np.array(docs[row:stop])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, mask=keys == NO_ID),
                pa.array(base + cuts[:-1]),
                pa.array(np.diff(cuts)),
                pa.Array.from_buffers(
                    pa.binary(), stop - row, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data)]
                ),
            ],
            ["doc_id", "start", "n_tokens", "token_bytes"],
        )
        row = stop


def checksums(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Place, length and CRC-32 of every document in the files."""
    return read(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )
