"""Find passages of benchmark items in documents.

Every item is cut into windows of consecutive words.  A document that holds a
window holds all of its words, so it is enough to look for the window's rarest
word: a prefix of one in the order of rarity.  Where that word stands, the
window's length and the word's place in it leave one candidate, which is then
compared word for word.

Words are runs of digits, letters a-z after lower-casing A-Z, and characters
beyond ASCII.  A text that is null or has no words has no windows and no hits.
Items without an id mark words but are not listed.  Repeated rows get equal
results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices

WINDOW_WORDS = 10
#: Characters of items searched for in one pass; bounds what is broadcast.
BLOCK_CHARACTERS = 2_000_000

_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower()
)


def words(text: str | None) -> list[bytes]:
    """Words of a text, as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageIndex:
    """Windows of a block of items, found by their rarest word."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], size: int):
        self.size = size
        self.windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            found = words(text)
            for start in range(max(1, len(found) - size + 1) if found else 0):
                window = tuple(found[start : start + size])
                self.windows[window].update([item_id] if item_id is not None else [])
        self.vocabulary = frozenset(word for window in self.windows for word in window)
        self.places: dict[bytes, set[tuple[int, int]]] = {}

    def order_by(self, frequency: dict[bytes, int]) -> None:
        """Choose each window's rarest word; equal counts go to the first in byte order."""
        places = defaultdict(set)
        for window in self.windows:
            rarest = min(window, key=lambda word: (frequency.get(word, 0), word))
            places[rarest].add((window.index(rarest), len(window)))
        self.places = dict(places)

    def search(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words inside windows (start, end), and the items they belong to."""
        if self.places.keys().isdisjoint(found):
            return [], set()
        hits, items = [], set()
        for position, word in enumerate(found):
            for offset, length in self.places.get(word, ()):
                start = position - offset
                if start < 0 or start + length > len(found):
                    continue
                owners = self.windows.get(tuple(found[start : start + length]))
                if owners is not None:
                    hits.append((start, start + length))
                    items |= owners
        return merge_runs(hits), items


def merge_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join runs that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _word_frequency(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each word of a block's vocabulary."""
    wanted = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                counts.update(wanted.value.intersection(words(text)))
        yield pa.RecordBatch.from_pydict(
            {
                "word": pa.array(list(counts), pa.binary()),
                "n": pa.array(list(counts.values()), pa.int64()),
            }
        )

    counted = texts.select("text").mapInArrow(run, "word binary, n long")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(row["word"]): row["n"] for row in rows}


_FOUND = ["_words", "_runs", "_items"]


def _search_block(documents: DataFrame, items: list[tuple[str | None, str | None]], size: int) -> DataFrame:
    """Add words, runs and items of one block to each row."""
    index = PassageIndex(items, size)
    index.order_by(_word_frequency(documents, index.vocabulary))
    shared = documents.sparkSession.sparkContext.broadcast(index)
    names = [*documents.columns, *_FOUND]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts, runs, items = [], [], []
            for text in part.column("text").to_pylist():
                found = words(text)
                hits, owners = shared.value.search(found)
                counts.append(len(found))
                runs.append([{"start": start, "end": end} for start, end in hits])
                items.append(sorted(owners))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            added = [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names)

    kinds = ("long", "array<struct<start:int,end:int>>", "array<string>")
    added = [F.lit(None).cast(kind).alias(name) for name, kind in zip(_FOUND, kinds)]
    return documents.mapInArrow(run, documents.limit(0).select("*", *added).schema)


def _mark_passages(documents: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Every row with what was found in it.

    The items are taken in blocks of bounded size, each searched for in all
    documents; most benchmarks fit one block.  The findings of several blocks are
    brought together by text, so each row gets its own whatever its id.
    """
    wanted = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    characters = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // BLOCK_CHARACTERS + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    search = lambda rows, number: _search_block(
        rows, [tuple(row) for row in wanted.where(block == number).collect()], size
    )
    if blocks == 1:
        return search(documents, 0)
    keyed = documents.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")), 256))
    passes = [search(keyed.select("_text", "text"), number).drop("text") for number in range(blocks)]
    merged = reduce(DataFrame.union, passes).groupBy("_text").agg(
        F.max("_words").alias("_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_runs")))).alias("_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("_items"),
    )
    return keyed.join(merged.withColumn("_runs", _joined_runs("_runs")), "_text").drop("_text")


def find_passages(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, items`` per document.

    ``runs`` are the word ranges inside item windows and ``items`` the sorted
    ids of those items.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    return _mark_passages(texts, items, size).select(
        "doc_id", *[F.col(name).alias(name[1:].replace("words", "n_words")) for name in _FOUND]
    )


def _joined_runs(column: str) -> F.Column:
    """Sorted runs with those that overlap or touch joined."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: F.Column, run: F.Column) -> F.Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(
            run["start"] <= last["end"],
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)),
        ).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(column, empty, add)


def contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: words, words inside item windows, and the items found."""
    covered = F.aggregate(
        "runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"]
    )
    return find_passages(documents, items, size).select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Documents without any passage of the items, all columns as they came.

    Each row is judged by its own text, rows that share an id or lack one too.
    """
    marked = _mark_passages(documents, items, size)
    return marked.where(F.size("_runs") == 0).select(*documents.columns)
