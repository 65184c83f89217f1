"""Near-duplicate groups by b-bit MinHash.

1. Each document's set of word shingles becomes a row of minima, hashed in
   bands; of every minimum only the low two bits are kept, packed.
2. Documents with equal sets are one class, represented by its smallest id.
3. Classes that share a band are candidates.  The share of equal bits, freed of
   the quarter that agrees by chance, estimates their similarity; clearly
   different pairs are dropped.
4. The rest are compared on full shingle sets.

A band shared by many documents is not compared all with all at first: each is
compared with a few leaders there.  Those already in one component need no
further link.  Documents that still share a band with another component are then
compared across components, so no link between components is missed.  There, a
pair is made only if the two differ from a leader of the band in something alike,
among their rarest differences, as every missing link does: neither a menu or
licence in many texts nor many loose copies of one text make pairs by themselves.
Parity bits of the full sets rule out most of the rest for certain.

The bands are chosen so that a pair just at the threshold shares none in one of
100,000 cases.  Documents without words (null, empty, white space) are linked
with nothing.  Repeated ids are repeated results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import id_lists, text_slices
from marketframe.llm.components import connected_components
from marketframe.llm.rows import numbered_rows
from marketframe.llm.scratch import settle, settle_compressed
from marketframe.llm.shingles import mix, numbers, shingle_sets

MISSED = 1e-5
MOST_MINIMA = 160
BITS = 2
#: The estimate may be off by this many standard deviations before a pair is dropped.
DEVIATIONS = 5
#: Documents of a band that all others there are compared with first.
LEADERS = 3
#: Length of the bit string that bounds from below how much two sets differ.
PARITY_BITS = 1024
#: Counters that order shingles by rarity; shingles that share one only seem more frequent.
RARITY_COUNTERS = 1 << 18


def bands_for(percent: int) -> tuple[int, int]:
    """Rows per band and number of bands for a similarity threshold."""
    best = (1, math.ceil(math.log(MISSED) / math.log(1 - percent / 100 + 1e-12)))
    for rows in range(2, 12):
        bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** rows))
        if rows * bands <= MOST_MINIMA:
            best = (rows, bands)
    return best


def _minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    lowest = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024, None] * factors + shifts
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def sketches(documents: DataFrame, words: int, rows: int, bands: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands, bits`` per document."""
    count = rows * bands
    factors, shifts = numbers(count, 37) | np.uint64(1), numbers(count, 41)
    band_salts = np.arange(bands, dtype=np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, hashes, keys, bits = [], [], [], []
            for found in shingle_sets(part.column("text").to_pylist(), words):
                sizes.append(len(found))
                if not len(found):
                    hashes.append(None)
                    continue
                with np.errstate(over="ignore"):
                    hashes.append(np.array([found.sum(), mix(found * factors[0]).sum()]).tobytes())
                lowest = mix(_minima(found, factors, shifts))
                joined = band_salts.copy()
                for row in lowest.reshape(bands, rows).T:
                    joined = mix(joined ^ row)
                keys.append(joined.view(np.int64))
                low = (lowest[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
                packed = np.packbits(low.astype(bool).ravel())
                packed = np.pad(packed, (0, -len(packed) % 8))
                bits.append(packed.view(np.int64))
            filled = np.array(sizes) > 0
            flat = lambda rows_: np.concatenate(rows_) if rows_ else np.empty(0, np.int64)
            per_row = lambda rows_: filled * (len(rows_[0]) if rows_ else 0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(hashes, pa.binary()),
                    id_lists(flat(keys), per_row(keys), pa.int64()),
                    id_lists(flat(bits), per_row(bits), pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_hash", "bands", "bits"],
            )

    schema = "doc_id long, n_shingles long, set_hash binary, bands array<long>, bits array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def estimated_similarity(left: Column, right: Column, minima: int) -> Column:
    """Similarity from packed bits, corrected for bits that agree by chance."""
    differ = F.lit(0)
    for place in range(-(-minima * BITS // 64)):
        unequal = left[place].bitwiseXOR(right[place])
        either = unequal.bitwiseOR(F.shiftrightunsigned(unequal, 1))
        differ += F.bit_count(either.bitwiseAND(F.lit(0x5555555555555555)))
    chance = 1 / (1 << BITS)
    return ((1 - differ / minima) - chance) / (1 - chance)


def lowest_estimate(percent: int, minima: int) -> float:
    """The smallest estimate that a pair at the threshold may get."""
    chance = 1 / (1 << BITS)
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - DEVIATIONS * math.sqrt(equal * (1 - equal) / minima) / (1 - chance)


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles, parity`` of the wanted documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = list(shingle_sets(part.column("text").to_pylist(), words))
            values = np.concatenate(found).view(np.int64)
            lists = id_lists(values, [len(row) for row in found], pa.int64())
            odd = [np.bincount((row % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS) & 1 for row in found]
            parity = np.packbits(np.concatenate(odd).astype(bool)).view(np.int64)
            parities = id_lists(parity, [PARITY_BITS // 64] * len(found), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), lists, parities], ["doc_id", "shingles", "parity"]
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, shingles array<long>, parity array<long>"
    return texts.join(wanted, "doc_id", "left_semi").mapInArrow(run, schema)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    counted = both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return counted.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def differing_at_least(left: Column, right: Column) -> Column:
    """A number of shingles that surely are in one of two sets only.

    Every shingle flips one of its set's parity bits, so sets that differ in k
    shingles differ in at most k bits.
    """
    return sum((F.bit_count(left[k].bitwiseXOR(right[k])) for k in range(PARITY_BITS // 64)), F.lit(0))


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``id, component, leader, size, shingles``: what is in one of a document's and its leader's sets only."""
    own = sets.select(F.col("doc_id").alias("id"), F.col("shingles").alias("own"))
    other = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("other"))
    apart = F.concat(F.array_except("own", "other"), F.array_except("other", "own"))
    both = members.join(own, "id").join(other, "leader")
    return both.select("id", "component", "leader", F.size("own").alias("size"), apart.alias("shingles"))


def _rare_differences(differences: DataFrame, percent: int) -> DataFrame:
    """``id, component, leader, size, apart, shingle, place, short`` for each document's rarest differences.

    ``apart`` counts its differences from the leader.  All are ordered alike, by how
    often a counter of leader and shingle was hit.  Two documents that differ in at
    most ``most`` shingles and have ``apart`` and no fewer differences share all but
    half of ``most`` of the former, so one of the first ``most / 2 + 1`` (marked
    ``short``); the other has it among its first ``most + 1``.
    """
    context = differences.sparkSession.sparkContext
    counter = F.xxhash64("leader", "shingle").bitwiseAND(F.lit(RARITY_COUNTERS - 1)).alias("counter")
    hits = differences.select("leader", F.explode("shingles").alias("shingle")).groupBy(counter)
    counted = hits.count().toArrow()
    frequency = np.zeros(RARITY_COUNTERS, dtype=np.int64)
    frequency[counted.column("counter").to_numpy()] = counted.column("count").to_numpy()
    shared = context.broadcast(frequency)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            lists, counters = batch.column("shingles"), batch.column("counters").flatten().to_numpy()
            apart = np.diff(lists.offsets.to_numpy())
            sizes = batch.column("size").to_numpy().astype(np.int64)
            most = (100 - percent) * (sizes + 100 * sizes // percent) // (100 + percent)
            counts = np.minimum(apart, most + 1)
            ends = np.cumsum(apart)[:-1]
            rarest = []
            for found, hit, count in zip(np.split(lists.flatten().to_numpy(), ends), np.split(counters, ends), counts):
                rarest.append(found[np.lexsort((found, shared.value[hit]))[:count]])
            rows = np.repeat(np.arange(len(sizes)), counts)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            taken = [batch.column(name).take(pa.array(rows)) for name in ("id", "component", "leader")]
            yield pa.RecordBatch.from_arrays(
                [
                    *taken,
                    pa.array(sizes[rows], pa.int64()),
                    pa.array(apart[rows], pa.int64()),
                    pa.array(np.concatenate(rarest)),
                    pa.array(place, pa.int64()),
                    pa.array(place <= most[rows] // 2),
                ],
                ["id", "component", "leader", "size", "apart", "shingle", "place", "short"],
            )

    hashed = F.transform("shingles", lambda shingle: F.xxhash64("leader", shingle).bitwiseAND(F.lit(RARITY_COUNTERS - 1)))
    schema = "id long, component long, leader long, size long, apart long, shingle long, place long, short boolean"
    return differences.withColumn("counters", hashed).mapInArrow(run, schema)


def _pairs_across(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may reach the threshold.

    ``sets`` holds differences from a ``leader`` with whom each document was compared
    before; full sets, without that column, are differences from an empty one.  Two
    documents that differ from the leader in nothing alike are as far from each other
    as both are from it together.  If that is near enough, both are linked with the
    leader already; so only documents that share a difference are paired.  What lies
    outside the largest component there is compared with everything else.
    """
    if "leader" not in sets.columns:
        sets = sets.select("id", "component", F.lit(-1).cast("long").alias("leader"), F.size("shingles").alias("size"), "shingles")
    rare = settle_compressed(_rare_differences(sets, percent))
    keys = ["leader", "shingle"]
    mixed = (
        rare.groupBy(*keys, "component")
        .count()
        .groupBy(*keys)
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    placed = settle_compressed(
        rare.join(mixed, keys).withColumn("outside", F.col("component") != F.col("largest")).drop("largest")
    )
    smaller, larger = placed.where("short").alias("s"), placed.alias("l")
    fits = F.expr(
        "s.leader = l.leader AND s.shingle = l.shingle AND s.component <> l.component"
        " AND (s.apart < l.apart OR s.apart = l.apart AND s.id < l.id)"
    )
    # The rarest shared difference has as many others behind it as the two must share besides.
    most = (100 - percent) / (100 + percent) * (F.col("s.size") + F.col("l.size")) + 1e-6
    more = F.col("l.apart") - F.col("s.apart")
    fits &= (2 * F.col("s.place") <= most - more) & (2 * F.col("l.place") <= most + more)
    found = [
        smaller.where("outside").join(larger, fits),
        smaller.where("NOT outside").join(larger.where("outside"), fits),
    ]
    ids = [part.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")) for part in found]
    return ids[0].union(ids[1]).distinct()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per document of ``doc_id, text``.

    Documents are linked if their shingle sets have ``percent`` or more of
    their union in common; ``component_id`` is the smallest id reachable over
    links, and that document is the one kept.
    """
    rows, bands = bands_for(percent)
    minima = rows * bands
    lowest = lowest_estimate(percent, minima)
    sketched = settle(sketches(documents, words, rows, bands))
    classes = settle(
        sketched.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    bits = classes.select("id", "bits")
    alike = lambda one, other: estimated_similarity(F.col(one), F.col(other), minima) >= lowest
    spread = classes.select("id", F.explode("bands").alias("band"))
    orders = [F.col("id"), *[F.xxhash64(F.lit(turn), "id") for turn in range(1, LEADERS)]]
    leaders = spread.groupBy("band").agg(
        F.array_distinct(F.array(*[F.min_by("id", order) for order in orders])).alias("leaders"),
        F.count("*").alias("size"),
    )
    shared = settle(spread.join(leaders.where("size > 1"), "band").drop("size"))

    wanted = shared.select(F.col("id").alias("doc_id")).distinct()
    sets = settle(_full_sets(documents, wanted, words).dropDuplicates(["doc_id"]))
    first = (
        shared.select(F.explode("leaders").alias("leader"), "id")
        .where("leader <> id")
        .select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b"))
        .distinct()
        .join(bits.toDF("a", "bits_a"), "a")
        .join(bits.toDF("b", "bits_b"), "b")
        .where(alike("bits_a", "bits_b"))
    )
    links = settle(_links(first.select("a", "b"), sets, percent))
    labels = connected_components(links)

    # Documents of bands that still hold more than one component, with the band's best linked leader.
    placed = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = settle(placed.select("band", "id", "component", "leaders"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.first("leaders").alias("leaders")
    )
    degrees = links.select(F.explode(F.array("a", "b")).alias("leader")).groupBy("leader").count()
    best = (
        mixed.where("low < high")
        .select("band", F.explode("leaders").alias("leader"))
        .join(degrees, "leader", "left")
        .groupBy("band")
        .agg(F.max_by("leader", F.struct(F.coalesce("count", F.lit(0)), "leader")).alias("leader"))
    )
    members = settle(placed.join(best, "band").where("id <> leader").select("id", "component", "leader").distinct())
    side = lambda name: sets.withColumnRenamed("doc_id", "id").join(bits, "id").select(
        F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("parity", "bits")],
        F.size("shingles").alias(f"size_{name}"),
    )
    both, differ = F.col("size_a") + F.col("size_b"), differing_at_least(F.col("parity_a"), F.col("parity_b"))
    possible = 100 * (both - differ) >= percent * (both + differ)
    apart = settle_compressed(_differences(members, sets))
    rest = _pairs_across(apart, percent).join(side("a"), "a").join(side("b"), "b")
    more = settle(_links(rest.where(alike("bits_a", "bits_b") & possible).select("a", "b"), sets, percent))
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    named = classes.select("set_hash", "id").join(labels, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component")
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_hash")
        .join(named, "set_hash", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, columns as they came.

    Each row is judged by itself: an id with several texts loses only those
    that repeat another row, and one of equal rows stays.
    """
    named = numbered_rows(documents)
    if named is None:
        others = near_duplicates(documents, words, percent).where("not kept").select("doc_id")
        return documents.join(others, "doc_id", "left_anti")
    found = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    others = found.where("not kept").select(F.col("doc_id").alias("_row"))
    return named.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(*documents.columns)
