"""Shared beginnings of conversations, as a trie.

Every distinct sequence of first turns is a node; conversations that begin with
it are its members.  The trie tells how much a cache of shared beginnings saves
and which openings branch most.

Totals over subtrees are summed by bands of ``BAND`` depths.  A node first adds
its values to its ancestors within its band only; the totals of the bands' top
nodes then form a trie of their own that is ``BAND`` times flatter, are completed
there in the same way, and are handed back to the band above.  So no node
explodes to more than ``BAND`` rows, and conversations of a thousand turns take
four rounds.

Conversations are rows of ``conv_id, turns``, turns an array of ``role, text``.  A
null role or text counts as empty; a null or empty array has no turns, and such a
conversation ends at the root.  Each row is a conversation of its own, repeated
ids included.  Other columns aren't read.  Without rows, there is no root either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.scratch import settle_compressed

BAND = 8
ROOT = bytes(16)
#: Nodes with more than this share of all nodes as children are matched by broadcast;
#: there are fewer of them than one divided by it.
OFTEN = 1e-3
IDS_TOGETHER = 1 << 16
ROWS_TOGETHER = 256

_MEMBERS = pa.schema(
    [
        ("row", pa.int64()),
        ("depth", pa.int32()),
        ("node", pa.binary()),
        ("parent", pa.binary()),
        ("characters", pa.int64()),
        ("ends", pa.bool_()),
        ("above", pa.list_(pa.list_(pa.binary()))),
    ]
)


def _below(parent: bytes, role: str, text: str) -> bytes:
    """Name of the node that a turn leads to."""
    named = role.encode("utf-8", "replace")
    content = len(named).to_bytes(8, "little") + named + text.encode("utf-8", "replace")
    return hashlib.blake2b(parent + content, digest_size=16).digest()


def _path(turns: list[dict]) -> Iterator[tuple]:
    """``depth, node, parent, characters, ends, above`` of each node of a conversation.

    ``above`` holds a list per level of bands: the ancestors that the node adds
    to.  A band's top node lists the band above it.
    """
    yield 0, ROOT, None, 0, not turns, []
    levels = [[ROOT]]
    node = ROOT
    for depth, turn in enumerate(turns, 1):
        parent, text = node, turn["text"] or ""
        node = _below(parent, turn["role"] or "", text)
        above, place = [], depth
        for level in range(len(levels) + 1):
            if level == len(levels):
                levels.append([ROOT])
            above.append(levels[level])
            top = place % BAND == 0
            levels[level] = [node] if top else [*levels[level], node]
            if not top:
                break
            place //= BAND
        yield depth, node, parent, len(text), depth == len(turns), above


def members(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, characters, ends, above``: one row per conversation and node.

    Written to the shared folder, since both the trie and the ends are read from it.
    """
    turn = lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text"))
    source = conversations.select("conv_id", F.transform("turns", turn).alias("turns"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                found = [
                    (row, *node)
                    for row, turns in enumerate(part.column("turns").to_pylist())
                    for node in _path(turns or [])
                ]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), _MEMBERS.types)]
                ids = part.column("conv_id").take(columns[0])
                yield pa.RecordBatch.from_arrays([ids, *columns[1:]], ["conv_id", *_MEMBERS.names[1:]])

    kind = source.schema["conv_id"].dataType.simpleString()
    shape = "depth int, node binary, parent binary, characters long, ends boolean, above array<array<binary>>"
    return settle_compressed(source.mapInArrow(run, f"conv_id {kind}, {shape}"))


def _add_above(entries: DataFrame, givers: DataFrame, level: int, values: list[str]) -> DataFrame:
    """Add each giver's values to its ancestors among the entries."""
    given = (
        givers.select(F.explode(F.get("above", F.lit(level))).alias("node"), *values)
        .groupBy("node")
        .agg(*[F.sum(value).alias(f"more_{value}") for value in values])
    )
    total = lambda value: (F.col(value) + F.coalesce(f"more_{value}", F.lit(0))).alias(value)
    return entries.join(given, "node", "left").select("node", "depth", "above", *[total(value) for value in values])


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each value, its sum over the node and everything below it."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    entries = nodes.select("node", "depth", "above", *values)
    bands, step = [], 1
    while step <= deepest:
        top = F.col("depth") % (step * BAND) == 0
        inner = _add_above(entries, entries.where(~top), len(bands), values)
        step *= BAND
        # A single band at the end holds complete totals and is read once.
        bands.append(inner if step > deepest and not bands else settle_compressed(inner))
        entries = bands[-1].where(top)
    if not bands:
        return entries.select("node", *values)
    totals = bands[-1]
    for level in reversed(range(len(bands) - 1)):
        tops = totals.where("depth > 0")
        totals = _add_above(bands[level], tops, level, values)
    return totals.select("node", *values)


def _with_parent_ids(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, the ``conv_id`` of each node's parent."""
    count = nodes.count()
    often = nodes.where(F.col("n_children") > OFTEN * count).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("often_id")
    )
    known = nodes.join(F.broadcast(often), "parent", "left")
    # Children that found their parent meet a row of their own instead of all one.
    key = F.when(F.col("often_id").isNull() & F.col("parent").isNotNull(), F.col("parent")).otherwise(F.col("node"))
    others = nodes.select(F.col("node").alias("_key"), F.col("conv_id").alias("_id"))
    own = F.when(F.col("parent").isNotNull(), F.coalesce("often_id", "_id"))
    return (
        known.withColumn("_key", key).join(others, "_key", "left")
        .withColumn("parent_conv_id", own)
        .drop("_key", "_id", "often_id")
    )


def prefix_trie(member_rows: DataFrame) -> DataFrame:
    """One row per node, from :func:`members`.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the parent
    (the root has none).  ``n_leaves`` counts childless nodes and ``saved`` the
    characters that members share with another one, both over the subtree.
    """
    own = member_rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.first(F.struct("depth", "parent", "characters", "above")).alias("same"),
    ).select("node", "conv_id", "n_convs", "same.*")
    own = settle_compressed(own)
    children = own.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = settle_compressed(
        own.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("characters"))
    )
    totals = subtree_totals(nodes, ["n_leaves", "saved"])
    return _with_parent_ids(nodes.drop("n_leaves", "saved", "characters", "above")).join(totals, "node")


def end_digests(member_rows: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256 of the ids of the conversations that end at a node.

    The ids are whole numbers, ascending and joined by commas.  They are joined
    by ranges first and digested range by range, so a node where very many end
    needs little memory.
    """
    ended = member_rows.where("ends")
    ranges = ended.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(*(batch.column(name).to_pylist() for name in ("node", "ids"))):
                if now == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = now, hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(node, digest.hexdigest())])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(run, "node binary, digest string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([row[0] for row in rows], pa.binary()), pa.array([row[1] for row in rows], pa.string())],
        ["node", "digest"],
    )


def trie_report(conversations: DataFrame) -> DataFrame:
    """Every node with its counts and a digest of the conversations that end there."""
    rows = members(conversations)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return prefix_trie(rows).join(end_digests(rows), "node", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", nothing).alias("ends_sha256"),
    )
