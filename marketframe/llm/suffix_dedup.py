"""Remove passages that an earlier document already holds, byte for byte.

A byte goes if a run of ``LENGTH`` bytes over it also occurs in a document with
a smaller id.  Suffix arrays find such runs, but only where texts differ:

1. Every run of ``LENGTH`` bytes contains an anchor: a short gram whose hash is
   the smallest around.  Equal runs have equal anchors.
2. Anchors are grouped by their gram and then by their whole context, all bytes
   that any run with this gram can reach.  Where contexts are equal, so are all
   their runs, and the smallest id keeps them.  Most repeated text ends here.
3. Different contexts around one gram may still share some runs, as at the ends
   of a copied passage.  One of each such context goes into a suffix array,
   where equal runs are neighbours.
4. A gram with very many contexts (the end of a line that countless documents
   share) has its runs grouped by hash instead, which Spark spreads over tasks.

Copies within one batch are settled before the shuffle, so a group of copies
sends one row per batch.  A null text counts as empty; texts shorter than
``LENGTH`` bytes lose nothing.  Rows that share an id are one document to
each other: they don't remove each other's bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices
from marketframe.llm.decontamination import merge_runs
from marketframe.llm.rows import numbered_rows
from marketframe.llm.scratch import settle_compressed
from marketframe.llm.shingles import RollingHash, mix
from marketframe.llm.suffix_array import suffix_array

LENGTH = 50
GRAM = 18
REACH = LENGTH - GRAM
#: Contexts of one gram from which on runs are grouped by hash.
MANY_CONTEXTS = 5000
#: Rows of one gram that a task holds before it goes on in parts.
HELD_ROWS = 1 << 20
#: Size of the texts that suffix arrays are built of.
BLOCK_BYTES = 1 << 14
KEY_BITS = np.uint64(16)


def _extreme(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = choose(values[:-step], values[step:])
        reach += step
    return values


def anchors(data: np.ndarray, sums: RollingHash) -> np.ndarray:
    """Places of the grams that are smallest in some run of ``LENGTH`` bytes."""
    if len(data) < LENGTH:
        return np.empty(0, dtype=np.int64)
    starts = np.arange(len(data) - GRAM + 1)
    grams = sums.between(starts, starts + GRAM)
    lowest = _extreme(grams, REACH + 1, np.minimum)
    edge = np.zeros(REACH, dtype=np.uint64)
    reached = _extreme(np.concatenate([edge, lowest, edge]), REACH + 1, np.maximum)
    return np.flatnonzero(reached == grams)


def _anchor_rows(documents: DataFrame) -> DataFrame:
    """Anchors by hashes of gram and context, and runs already known to repeat.

    ``start`` is an anchor's place and ``stop`` 0, or both bound the bytes to
    remove; those rows have no context.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode(), dtype=np.uint8)
                if len(data) < LENGTH:
                    continue
                sums = RollingHash(data)
                places = anchors(data, sums)
                start = np.maximum(places - REACH, 0)
                stop = np.minimum(places + GRAM + REACH, len(data))
                gram = sums.between(places, places + GRAM) >> KEY_BITS
                context = mix(sums.between(start, stop) + (places - start).astype(np.uint64)) >> KEY_BITS
                for column, values in zip(columns, (gram, context, np.full(len(places), doc_id), places)):
                    column.append(values.astype(np.int64))
            if columns[0]:
                yield _settled_here(*map(np.concatenate, columns))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "gram long, context long, doc_id long, start int, stop int"
    )


def _new(*keys: np.ndarray) -> np.ndarray:
    """Whether each row of sorted keys differs from the row before it."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def _settled_here(gram: np.ndarray, context: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Send on only the smallest id of each context; other documents lose these bytes."""
    order = np.lexsort((doc, context, gram))
    gram, context, doc, place = gram[order], context[order], doc[order], place[order]
    new = _new(gram, context)
    known = doc > doc[new][np.cumsum(new) - 1]
    runs = _joined(doc[known], place[known])
    keep = ~known
    rows = [
        (gram[keep], runs[1]),  # the place of a run serves to spread these rows
        (context[keep], np.zeros(len(runs[0]), dtype=np.int64)),
        (doc[keep], runs[0]),
        (place[keep], runs[1]),
        (np.zeros(int(keep.sum()), dtype=np.int64), runs[2]),
    ]
    values = [np.concatenate(pair) for pair in rows]
    masks = [None, values[4] > 0, None, None, None]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, kind, mask=mask) for v, kind, mask in zip(values, kinds, masks)],
        ["gram", "context", "doc_id", "start", "stop"],
    )


def _joined(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, stop`` of the bytes around anchors; neighbours make one run.

    ``stop`` may lie behind the end of the text.
    """
    order = np.lexsort((place, doc))
    doc, start = doc[order], np.maximum(place[order] - REACH, 0)
    stop = place[order] + GRAM + REACH
    apart = np.ones(len(doc), dtype=bool)
    apart[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1])
    heads = np.flatnonzero(apart)
    tails = np.append(heads[1:], len(doc))[: len(heads)] - 1
    return doc[heads], start[heads], stop[tails]


def _compare_contexts(rows: DataFrame) -> DataFrame:
    """Settle equal contexts; return runs to remove and contexts that are still open.

    Rows arrive sorted, so a task holds the contexts of one gram at a time, and
    of a gram with very many only a part.  Open contexts have ``stop`` 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((4, 0), dtype=np.int64)
        large = None
        for batch in batches:
            settled = batch.filter(pc.is_null(batch.column("context")))
            if settled.num_rows:
                yield _result([settled.column(k).to_numpy() for k in ("gram", "doc_id", "start", "stop")], False)
            fresh = batch.filter(pc.is_valid(batch.column("context")))
            columns = [fresh.column(k).to_numpy().astype(np.int64) for k in ("gram", "context", "doc_id", "start")]
            held = np.concatenate([held, np.array(columns).reshape(4, -1)], axis=1)
            if not held.shape[1]:
                continue
            cut = int(np.searchsorted(held[0], held[0, -1]))
            if held.shape[1] - cut > HELD_ROWS:
                # Too many for one gram: go on from its last context.
                large = held[0, -1]
                cut += int(np.searchsorted(held[1, cut:], held[1, -1]))
            yield from _compared(held[:, :cut], large)
            held = held[:, cut:]
        yield from _compared(held, large)

    return (
        rows.repartition("gram")
        .sortWithinPartitions("gram", "context", "doc_id")
        .mapInArrow(run, "gram long, doc_id long, start int, stop int, many boolean")
    )


def _compared(rows: np.ndarray, large: int | None) -> Iterator[pa.RecordBatch]:
    if not rows.shape[1]:
        return
    gram, context, doc, place = rows
    new = _new(gram, context)
    first = doc[new][np.cumsum(new) - 1]
    grams = np.cumsum(_new(gram)) - 1
    contexts = np.bincount(grams, weights=new)[grams]
    known = doc > first
    if known.any():
        runs = _joined(doc[known], place[known])
        yield _result([runs[1], *runs], False)
    many = (contexts > MANY_CONTEXTS) | (gram == (-1 if large is None else large))
    for chosen, flag in ((~known & (contexts > 1) & ~many, False), (~known & many, True)):
        if chosen.any():
            yield _result([gram[chosen], doc[chosen], place[chosen], np.zeros(int(chosen.sum()))], flag)


def _result(columns: list[np.ndarray], many: bool) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    arrays = [pa.array(values.astype(np.int64)).cast(kind) for values, kind in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays(
        [*arrays, pa.array(np.full(len(columns[0]), many))], ["gram", "doc_id", "start", "stop", "many"]
    )


def _open_contexts(documents: DataFrame, compared: DataFrame) -> DataFrame:
    """``gram, many, doc_id, start, at, bytes`` of open contexts; ``at`` is the gram's place in them."""
    wanted = compared.where("stop = 0").groupBy("doc_id").agg(
        F.collect_list(F.struct("gram", "many", "start")).alias("places")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, target=1 << 20):
            rows = []
            for doc_id, text, places in zip(*(part.column(k).to_pylist() for k in ("doc_id", "text", "places"))):
                data = (text or "").encode()
                for place in places:
                    start = max(place["start"] - REACH, 0)
                    content = data[start : place["start"] + GRAM + REACH]
                    rows.append((place["gram"], place["many"], doc_id, start, place["start"] - start, content))
            yield pa.RecordBatch.from_pydict(
                {field.name: pa.array(list(column), field.type) for field, column in zip(_CONTEXT, zip(*rows))}
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(wanted, "doc_id").mapInArrow(
        run, "gram long, many boolean, doc_id long, start int, at int, bytes binary"
    )


_CONTEXT = pa.schema(
    [
        ("gram", pa.int64()),
        ("many", pa.bool_()),
        ("doc_id", pa.int64()),
        ("start", pa.int32()),
        ("at", pa.int32()),
        ("bytes", pa.binary()),
    ]
)


def repeated_runs(doc: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    """``doc_id, start, stop`` of runs that also occur under a smaller id.

    Takes the id, place and size of each context and the bytes of all, one after
    the other; equal runs are neighbours in the suffix array of these bytes.
    """
    if len(data) < LENGTH:
        return _run_batch([[], [], []])
    docs = np.repeat(doc, size)
    begins = np.repeat(np.cumsum(size) - size, size)
    offsets = np.arange(len(data)) - begins
    whole = offsets + LENGTH <= np.repeat(size, size)
    order = suffix_array(data.tobytes())
    order = order[whole[order]]
    if not len(order):
        return _run_batch([[], [], []])
    runs = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    new = np.ones(len(order), dtype=bool)
    for at in range(1, len(order), 1 << 16):
        part = order[at - 1 : at + (1 << 16)]
        new[at : at + len(part) - 1] = (runs[part[1:]] != runs[part[:-1]]).any(axis=1)
    first = np.minimum.reduceat(docs[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    hit = np.sort(order[docs[order] > first])
    place = np.repeat(start, size) + offsets
    # Consecutive hits in one context are one run.
    heads = np.flatnonzero(np.append(True, (np.diff(hit) != 1) | (begins[hit][1:] != begins[hit][:-1]))[: len(hit)])
    tails = np.append(heads[1:], len(hit))[: len(heads)] - 1
    return _run_batch([docs[hit[heads]], place[hit[heads]], place[hit[tails]] + LENGTH])


def _occurs_twice(gram: np.ndarray, data: np.ndarray, start: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Whether the half reach of bytes from ``start`` on, if ``inside``, comes again with the same gram."""
    found = np.zeros(len(gram), dtype=bool)
    if inside.any():
        parts = data[start[inside][:, None] + np.arange(REACH // 2)].view(np.uint64)
        key = mix(gram[inside].astype(np.uint64))
        for column in parts.T:
            key = mix(key + column)
        _, slot, count = np.unique(key, return_inverse=True, return_counts=True)
        found[inside] = count[slot] > 1
    return found


def _runs_among(contexts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs shared by contexts of one gram, for whole grams in order.

    A run reaches at least half of ``REACH`` beyond the gram on one side, so only
    contexts that have those bytes in common with another are sorted.
    """
    gram, doc, start, at = (contexts.column(k).to_numpy().astype(np.int64) for k in ("gram", "doc_id", "start", "at"))
    content = contexts.column("bytes").cast(pa.large_binary())
    edges = np.frombuffer(content.buffers()[1], dtype=np.int64)[content.offset : content.offset + len(content) + 1]
    data = np.frombuffer(content.buffers()[2], dtype=np.uint8)
    half, begin, size = REACH // 2, edges[:-1], np.diff(edges)
    before = _occurs_twice(gram, data, begin + at - half, at >= half)
    after = _occurs_twice(gram, data, begin + at + GRAM, at + GRAM + half <= size)
    alike = np.flatnonzero(before | after)
    if not len(alike):
        return
    # A block ends with the gram that fills it.
    filled = np.cumsum(size[alike]) // BLOCK_BYTES
    heads = np.flatnonzero(_new(gram[alike]))
    blocks = heads[_new(filled[heads])]
    for rows in np.split(alike, blocks[1:]):
        sizes = size[rows]
        places = np.arange(sizes.sum()) + np.repeat(begin[rows] - (np.cumsum(sizes) - sizes), sizes)
        yield repeated_runs(doc[rows], start[rows], sizes, data[places])


def _runs_by_suffix_array(contexts: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            gram = held.column("gram").to_numpy()
            # The last gram may go on in the next batch.
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield from _runs_among(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None:
            yield from _runs_among(held)

    few = contexts.where("not many").select("gram", "doc_id", "start", "at", "bytes")
    ordered = few.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInArrow(run, "doc_id long, start int, stop int")


def _run_batch(columns: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.asarray(column, dtype=np.int64)).cast(kind) for column, kind in zip(columns, kinds)],
        ["doc_id", "start", "stop"],
    )


def _runs_by_hash(contexts: DataFrame) -> DataFrame:
    """The same for grams with many contexts: runs grouped by hash, copies combined first."""
    run = F.expr(f"substring(bytes, offset + 1, {LENGTH})")
    runs = (
        contexts.where("many")
        .select("doc_id", "start", "bytes", F.explode(F.expr(f"sequence(0, length(bytes) - {LENGTH})")).alias("offset"))
        .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), F.unhex(F.md5(run)).alias("run"))
    )
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return runs.join(first, "run").where("doc_id > first").select(
        "doc_id", "start", (F.col("start") + LENGTH).alias("stop")
    )


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: byte ranges to remove, with overlaps; the last may pass the text's end."""
    compared = settle_compressed(_compare_contexts(_anchor_rows(documents)))
    contexts = settle_compressed(_open_contexts(documents, compared))
    known = compared.where("stop > 0").select("doc_id", "start", "stop")
    spans = known.union(_runs_by_suffix_array(contexts)).union(_runs_by_hash(contexts))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` per document.

    ``removed`` are the merged byte ranges taken out and ``kept`` the bytes left,
    which may cut a character in two.  Where an id has several texts, all but one
    count as later than every other document; equal rows get equal results.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = numbered_rows(texts)
    if named is None:
        return _without_spans(texts, repeated_spans(texts))
    rows = named.select(F.col("_row").alias("doc_id"), "text").distinct()
    found = _without_spans(rows, repeated_spans(rows)).withColumnRenamed("doc_id", "_row")
    return named.select("doc_id", "_row").join(found, "_row").drop("_row")


def _without_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each text's spans and take them out."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, removed, kept = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data = (text or "").encode()
                merged = merge_runs((span["start"], min(span["stop"], len(data))) for span in spans or ())
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": start, "stop": stop} for start, stop in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"],
            )

    return texts.join(spans, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary"
    )


def repeated_bytes_report(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, those removed, in how many runs, and a digest of the rest."""
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return remove_repeated(documents).select(
        "doc_id",
        "n_bytes",
        total.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
