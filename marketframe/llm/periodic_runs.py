"""Periodic runs: words that repeat over and over, as loops in scrapers and models leave them.

A run is a stretch of consecutive words with smallest period q, that is, each
word equals the one q words before it, holding at least ``LEAST_PERIODS``
periods and ``LEAST_WORDS`` words.  It is as long as it can be: no neighbouring
word continues it.

Runs are found in one pass over the words.  A word that also stands q words
earlier lengthens the match on the diagonal of lag q; a diagonal that misses a
word has ended and gives a run if its match was long enough.  Words such as
"the" stand in most places, so earlier places count only where the words before
them match too.  Within a run, the nearest such place lies one period back as
soon as the matching context is as long as the period.  So each word needs only
its nearest earlier place for contexts of 16, 32, 64 ... words, and even one word
repeated a million times takes near linear time.

A null or blank text has no words and no runs.  Repeated rows get equal results.
Only the columns named here are read; a column named ``runs`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: A run matches itself one period back over at least so many words.
FIRST_CONTEXT = 16

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the text that each belongs to."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), pc.list_parent_indices(lists).filter(real).to_numpy().astype(np.int64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _nearest_earlier(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those places whose hash stands at an earlier one too, and how far back it last does."""
    values = hashes[places]
    ordered = np.sort(values)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return places[:0], places[:0]
    slot = np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)
    again = repeated[slot] == values
    places, slot = places[again], slot[again]
    order = np.argsort(slot, kind="stable")
    places, slot = places[order], slot[order]
    same = slot[1:] == slot[:-1]
    return places[1:][same], np.diff(places)[same]


def earlier_places(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``place, lag, context``: words that stand ``lag`` words earlier too, after an equal context.

    ``words`` are numbered words and ``texts`` the text of each; no context
    reaches into another text.  Sorted by place.
    """
    hashes = _mixed(words.astype(np.uint64) ^ _mixed(texts.astype(np.uint64) + np.uint64(1)))
    place = np.arange(len(words))
    found, context, shortest = [], 1, 0
    while len(place):
        if context >= FIRST_CONTEXT:
            begins = np.searchsorted(texts, texts)
            here, lags = _nearest_earlier(hashes, np.flatnonzero(np.arange(len(place)) - begins >= context - 1))
            # Shorter contexts have settled shorter lags already.
            fits = (lags > shortest) & (lags <= context)
            found.append((place[here[fits]], lags[fits], np.full(fits.sum(), context)))
            # Only texts that repeat a context can repeat a longer one.
            stays = np.isin(texts, texts[here])
            hashes, place, texts, shortest = hashes[stays], place[stays], texts[stays], context
        longer = np.zeros_like(hashes)
        longer[context:] = _mixed(hashes[context:] * np.uint64(0xD1342543DE82EF95) + hashes[:-context])
        hashes, context = longer, 2 * context
    if not found:
        return place, place, place
    places, lags, contexts = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(places, kind="stable")
    return places[order], lags[order], contexts[order]


def find_runs(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of each run, sorted; starts count over all texts."""
    runs = []
    diagonals: dict[int, tuple[int, int]] = {}

    def end(lag: int) -> None:
        last, matched = diagonals[lag]
        length = matched + lag
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((last - length + 1, length, lag))

    for place, lag, context in zip(*(part.tolist() for part in earlier_places(words, texts))):
        last, matched = diagonals.get(lag, (-2, 0))
        if last == place - 1:
            diagonals[lag] = place, matched + 1
        else:
            if matched:
                end(lag)
            diagonals[lag] = place, context
    for lag in diagonals:
        end(lag)
    return sorted(runs)


def _repeats(runs: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a run after its first period."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def _lists(values: pa.Array, rows: np.ndarray, size: int) -> pa.Array:
    """One list per row from values and the row of each."""
    offsets = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The documents with ``runs`` and with only the first period of each run left in ``text``.

    ``runs`` lists ``start, length, period`` in words, by start and period.  The
    words left in ``text`` are joined by single spaces; null becomes empty.
    """
    source = documents.drop("runs").withColumn("text", F.col("text").cast("string"))
    names = [*source.columns, "runs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, texts = split_texts(part.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy()
            runs = np.array(find_runs(numbers, texts), dtype=np.int64).reshape(-1, 3)
            kept = ~_repeats(runs, len(words))
            left = _lists(words.filter(pa.array(kept)), texts[kept], part.num_rows)
            rows = texts[runs[:, 0]]
            starts = runs[:, 0] - np.searchsorted(texts, rows)
            fields = [pa.array(column) for column in (starts, runs[:, 1], runs[:, 2])]
            found = pa.StructArray.from_arrays(fields, [field.name for field in RUN_TYPE.value_type])
            columns = dict(zip(part.schema.names, part.columns))
            columns |= {"text": pc.binary_join(left, " "), "runs": _lists(found, rows, part.num_rows)}
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    shape = "array<struct<start:long,length:long,period:long>>"
    schema = source.limit(0).withColumn("runs", F.array().cast(shape)).schema
    return source.mapInArrow(run, schema)


def runs_report(documents: DataFrame) -> DataFrame:
    """Per document: its runs, the one with the most periods, and digests of runs and text.

    The most periods are compared exactly; ties go to the smallest start, then
    period.  Without a run its columns are null.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    ranked = F.transform(
        "runs",
        lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run")),
    )
    return collapse_runs(documents.select("doc_id", "text")).select(
        "doc_id", "text", "runs", F.array_max(ranked)["run"].alias("top")
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
