"""Which addresses to keep: rules first, then a language model of accepted and of rejected ones.

A rule names a host and the start of a path, and accepts or rejects the
addresses below them; the longest rule that fits decides.  The addresses that
rules decide are what the rest is judged by: one smoothed variable-order Markov
model over characters learns the accepted ones, another the rejected ones.  An
address scores the difference of its two log-likelihoods per character, and is
rejected above a limit set on addresses kept out of learning: few accepted ones
pass it, and where both kinds lie apart, it is halfway between them.

A null address, or one without ``://``, has no host and no path; no rule fits it
and it is kept.  So is everything else without a rule as long as rules have
accepted or rejected nothing to learn from.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketframe.llm.scratch import settle_compressed
from marketframe.llm.shingles import mix

ALLOW, BLOCK = "allow", "block"

#: Characters that the next one may depend on, at most.
ORDER = 5
#: Contexts of three characters or more share so many places, chosen by hash, so
#: that the model's size doesn't depend on how many addresses it has seen.
CONTEXTS = 1 << 16
#: Of all different addresses with a verdict, one in ``HELD_OUT`` sets the limit;
#: the model learns the others.
HELD_OUT = 4
#: Steps in which scores are counted to set the limit.
SCORE_STEP = 0.001
#: Share of accepted addresses that may lie above the limit.
ACCEPTED_LOST = 0.01
SCORED_TOGETHER = 4_096

START, END = b"\x01" * ORDER, b"\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, below the start of a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        below = (host == self.host) | host.endswith(f".{self.host}")
        return below & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A to Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path`` and the ``rule`` and ``verdict`` of the longest rule that fits.

    Among rules of one length, the one with the longer host decides.  Columns of
    these names are replaced.
    """
    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ordered = sorted(rules, key=lambda rule: (len(rule.name), len(rule.host)), reverse=True)
    first = lambda value: F.coalesce(
        F.lit(None).cast("string"),
        *[F.when(rule.fits(F.col("host"), F.col("path")), F.lit(value(rule))) for rule in ordered],
    )
    return parts.withColumns({"rule": first(lambda rule: rule.name), "verdict": first(lambda rule: rule.verdict)})


def _windows(addresses: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the ``ORDER`` before it as one number, and the row of each."""
    rows = [START + address.encode("utf-8", "replace") + END for address in addresses]
    data = np.frombuffer(b"".join(rows), dtype=np.uint8).astype(np.uint64)
    window = np.zeros(len(data), dtype=np.uint64)
    for back in range(ORDER + 1):
        window[back:] |= data[: len(data) - back] << np.uint64(8 * back)
    sizes = np.array([len(row) for row in rows])
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    scored = place >= ORDER
    return window[scored], np.repeat(np.arange(len(rows)), sizes)[scored]


def _last(window: np.ndarray, size: int) -> np.ndarray:
    return window & np.uint64((1 << (8 * size)) - 1)


def _grams(window: np.ndarray, length: int) -> np.ndarray:
    """The last character of each window below its context of ``length`` characters."""
    gram = _last(window, length + 1)
    if length < 3:
        return gram
    place = mix(gram >> np.uint64(8)) & np.uint64(CONTEXTS - 1)
    return place << np.uint64(8) | gram & np.uint64(255)


@dataclass(frozen=True)
class Counts:
    """How often each character followed each context of one length, per verdict."""

    grams: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, seen: np.ndarray) -> Counts:
        order = np.argsort(grams)
        grams, seen = grams[order], seen[order]
        contexts, slot = np.unique(grams >> np.uint64(8), return_inverse=True)
        totals, followers = np.zeros((len(contexts), 2)), np.zeros((len(contexts), 2))
        np.add.at(totals, slot, seen)
        np.add.at(followers, slot, seen > 0)
        return cls(grams, seen, contexts, totals, followers)

    def smooth(self, window: np.ndarray, length: int, shorter: np.ndarray) -> np.ndarray:
        """Witten-Bell: the shorter context's estimate fills in for followers never seen."""
        gram = _grams(window, length)
        seen = _look_up(self.grams, self.seen, gram)
        totals = _look_up(self.contexts, self.totals, gram >> np.uint64(8))
        followers = _look_up(self.contexts, self.followers, gram >> np.uint64(8))
        known = totals > 0
        mixed = (seen + followers * shorter) / np.where(known, totals + followers, 1)
        return np.where(known, mixed, shorter)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[slot] == wanted)[:, None], values[slot], 0)


@dataclass(frozen=True)
class AddressModel:
    """Models of accepted and rejected addresses, and the score from which on to reject."""

    counts: tuple[Counts, ...]
    limit: float = np.inf

    @classmethod
    def learn(cls, addresses: DataFrame) -> AddressModel:
        """Count what follows each context in all ``address`` texts, by ``verdict``."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, SCORED_TOGETHER):
                    part = batch.slice(start, SCORED_TOGETHER)
                    window, rows = _windows(part.column("address").to_pylist())
                    rejected = np.array([verdict == BLOCK for verdict in part.column("verdict").to_pylist()])[rows]
                    for length in range(ORDER + 1):
                        grams, slot = np.unique(_grams(window, length), return_inverse=True)
                        seen = [np.bincount(slot, chosen, len(grams)).astype(np.int64) for chosen in (~rejected, rejected)]
                        columns = [np.full(len(grams), length), grams.astype(np.int64), *seen]
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["length", "gram", "accepted", "rejected"])

        counted = addresses.select("verdict", "address").mapInArrow(
            run, "length long, gram long, accepted long, rejected long"
        )
        # At most as many rows as contexts have followers.
        table = counted.groupBy("length", "gram").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).toArrow()
        length, gram, *seen = (column.to_numpy() for column in table.columns)
        seen = np.stack(seen, axis=1).astype(float)
        return cls(tuple(Counts.of(gram[length == n].astype(np.uint64), seen[length == n]) for n in range(ORDER + 1)))

    def score(self, addresses: list[str]) -> np.ndarray:
        """Log-likelihood as a rejected address less that as an accepted one, per character."""
        window, rows = _windows(addresses)
        distinct, slot = np.unique(window, return_inverse=True)
        chance = np.full((len(distinct), 2), 1 / 256)
        for length, counts in enumerate(self.counts):
            chance = counts.smooth(distinct, length, chance)
        ratio = np.log(chance[:, 1]) - np.log(chance[:, 0])
        return np.bincount(rows, ratio[slot], len(addresses)) / np.bincount(rows, minlength=len(addresses))


def _with_scores(source: DataFrame, column: str, model: AddressModel) -> DataFrame:
    """Add ``address_score`` of the addresses in ``column``, null where they are."""
    shared = source.sparkSession.sparkContext.broadcast(model)
    names = [*source.columns, "address_score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_TOGETHER):
                part = batch.slice(start, SCORED_TOGETHER)
                addresses = part.column(column)
                scores = np.full(part.num_rows, np.nan)
                judged = addresses.is_valid().to_numpy(zero_copy_only=False)
                if judged.any():
                    scores[judged] = shared.value.score(addresses.drop_null().to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, mask=~judged)], names)

    return source.mapInArrow(run, source.limit(0).withColumn("address_score", F.lit(None).cast("double")).schema)


def fit(ruled: DataFrame) -> AddressModel | None:
    """Learn from all addresses with a verdict; None if one of the verdicts has none.

    Different addresses count once each, however often they were crawled, and a
    hash tells which of them set the limit, so every run gives the same model.
    """
    held = F.pmod(F.xxhash64(F.lit("limit"), "address"), F.lit(1 << 20)) < (1 << 20) // HELD_OUT
    addresses = settle_compressed(
        ruled.where(F.col("verdict").isNotNull())
        .select("verdict", F.concat("host", "path").alias("address"))
        .distinct()
        .withColumn("held", held)
    )
    groups = {(row["verdict"], row["held"]) for row in addresses.select("verdict", "held").distinct().collect()}
    if len({verdict for verdict, _ in groups}) < 2:
        return None
    # Very few addresses all serve both purposes.
    alone = [verdict for verdict in (ALLOW, BLOCK) if len({(verdict, True), (verdict, False)} & groups) < 2]
    both = F.col("verdict").isin(alone)
    model = AddressModel.learn(addresses.where(~F.col("held") | both))
    scored = _with_scores(addresses.where(F.col("held") | both).select("verdict", "address"), "address", model)
    # One row per step of the scores, which the model bounds.
    score = F.col("address_score")
    steps = scored.groupBy("verdict", F.floor(score / SCORE_STEP).alias("step")).agg(
        F.count("*").alias("n"), F.min(score).alias("low"), F.max(score).alias("high")
    ).orderBy("step").collect()

    def step_at(verdict: str, share: float, whole: np.ufunc) -> Row:
        found = [row for row in steps if row["verdict"] == verdict]
        passed = np.cumsum([row["n"] for row in found])
        return found[int(np.searchsorted(passed, whole(share * (passed[-1] - 1)), side="right"))]

    highest = step_at(ALLOW, 1 - ACCEPTED_LOST, np.ceil)["high"]
    lowest = step_at(BLOCK, ACCEPTED_LOST, np.floor)["low"]
    return AddressModel(model.counts, float(max(highest, (highest + lowest) / 2)))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """All columns of the pages plus ``host, path, rule, address_score, verdict``.

    The score is null where a rule decides.  Columns of these names are replaced.
    """
    ruled = apply_rules(pages.drop("address_score"), rules)
    model = fit(ruled)
    if model is None:
        return ruled.withColumns(
            {"address_score": F.lit(None).cast("double"), "verdict": F.coalesce("verdict", F.lit(ALLOW))}
        )
    open_ = F.col("verdict").isNull() & (F.col("host") != "")
    source = ruled.withColumn("_address", F.when(open_, F.concat("host", "path")))
    rejected = F.coalesce(F.col("address_score") > model.limit, F.lit(False))
    return (
        _with_scores(source, "_address", model)
        .withColumn("verdict", F.coalesce("verdict", F.when(rejected, BLOCK).otherwise(ALLOW)))
        .drop("_address")
    )
