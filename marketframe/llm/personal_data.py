"""Personal data in texts: strict rules, and boosted trees for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their strict
forms are always found.  Wide generators also propose anything that looks like
one, such as a phone number without its country code; boosted trees score the
format and surroundings of those proposals, and a threshold per kind, set on
held-out proposals, selects spans.  The strict spans always stay.

The trees learn without labels from all documents: strict spans with the part
removed that the rules insist on are examples.  Counterexamples are proposals whose
format rules personal data out, such as dates and amounts; other proposals may
well be personal data, so nothing is learned from them.

A null text counts as empty and has no spans.  Offsets count code points.
Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  #: start, place of the kind in KINDS, end

#: Share of right selections that a threshold must reach on held-out proposals.
PRECISION = 0.99

# The look-behinds and possessive repeats only save time on long runs.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WIDE = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:[.,:][0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]?[0-9]{3,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9(])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,4}(?![0-9])"),
}
# What follows the local part of an address that isn't in the strict form:
# "name @ host.org", "name [at] host [dot] org", "name at host dot org".
_WIDE_HOSTS = (
    re.compile(
        r"[@\[({<](?:(?<=@) ?|(?<!@) ?(?:[aA][tT]|@) ?[\])}>] ?)[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[({<] ?(?:[dD][oO][tT]|\.) ?[\])}>] ?| dot )[A-Za-z0-9-]++)+"
    ),
    re.compile(r" at [A-Za-z0-9-]++(?: dot [A-Za-z0-9-]++)+"),
)
#: How examples of such addresses are written: in place of the @ and of dots in the host.
_WIDE_FORMS = ((" @ ", "."), (" [at] ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" at ", " dot "))
_DIGITS = re.compile(r"[0-9]+")
_MONEY_BEFORE = re.compile(r"(?:[$€£¥]|\b(?:EUR|USD|GBP)) ?$")
_MONEY_AFTER = re.compile(r"(?:[.,][0-9]+)? ?(?:[$€£¥%]|(?:EUR|USD|GBP)\b)")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        # The local part is the run of allowed characters that ends at the @.
        length = _LOCAL.match(text[end:at][::-1]).end() if at - end <= 256 else _run_before(text, end, at)
        domain = _DOMAIN.match(text, at) if length else None
        if domain:
            yield at - length, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def _run_before(text: str, start: int, at: int) -> int:
    size = 256
    while True:
        part = text[max(start, at - size) : at]
        length = _LOCAL.match(part[::-1]).end()
        if length < len(part) or at - size <= start:
            return length
        size *= 4


def _wide_emails(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _WIDE_HOSTS:
        for match in pattern.finditer(text):
            end = match.start() - (text[match.start() - 1 : match.start()] == " ")
            # A local part has 64 characters at most.
            local = _LOCAL.match(text[max(0, end - 64) : end][::-1])[0]
            if any(map(str.isalnum, local)):
                yield end - len(local), match.end()


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict forms, leftmost and without overlap within a kind."""
    found: list[Span] = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        # Without leading zeros: numbers of thousands of digits can't be read.
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def proposals(text: str, taken: list[Span]) -> list[Span]:
    """Wider candidates of every kind that touch no span already taken; they may overlap."""
    found = [
        (match.start(), KINDS.index(kind), match.end())
        for kind, pattern in _WIDE.items()
        for match in pattern.finditer(text)
    ]
    found += [(start, 0, end) for start, end in _wide_emails(text)]
    found.sort()
    free, place, reach = [], 0, -1
    for span in found:
        while place < len(taken) and taken[place][0] < span[2]:
            reach = max(reach, taken[place][2])
            place += 1
        if reach <= span[0]:
            free.append(span)
    return free


def ruled_out(text: str, span: Span) -> bool:
    """Whether a proposal's format alone says that it is no personal data."""
    start, kind, end = span
    groups = _DIGITS.findall(text[start:end])
    digits = "".join(groups)
    if KINDS[kind] == "email":
        # The last part of a host name is a word, that of a price ("3 @ 4.50") isn't.
        return not re.search(r"[A-Za-z]{2}$", text[start:end])
    if KINDS[kind] == "ip":
        return any(int(group) > 255 for group in groups)
    if KINDS[kind] == "card":
        return not 14 <= len(digits) <= 19 or not _luhn(digits)
    years = [group for group in groups[:3] if len(group) == 4 and 1900 <= int(group) < 2100]
    days = [group for group in groups[:3] if len(group) <= 2 and int(group) <= 31]
    date = bool(years) and len(years) + len(days) == len(groups[:3])
    amount = _MONEY_BEFORE.search(text[max(0, start - 4) : start]) or _MONEY_AFTER.match(text, end)
    return not 7 <= len(digits) <= 14 or date or bool(amount)


def span_features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what stands around it."""
    start, kind, end = span
    value = text[start:end]
    # Digits say nothing about an e-mail address; the end of its host name does.
    groups = _DIGITS.findall(value) if KINDS[kind] != "email" else []
    digits = "".join(groups)
    before, after = text[max(0, start - 12) : start], text[end : end + 2]
    return [
        kind,
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        float(_luhn(digits)),
        float(all(int(group) <= 255 for group in groups)),
        float(value[-2:].isalpha()),
        value.count("."),
        value.count("-") + value.count(" "),
        value.count("("),
        float(bool(before) and before[-1].isalnum()),
        float(bool(after) and after[0].isalnum()),
        sum(c.isdigit() for c in before),
        sum(c in "$%#=&*" for c in before + after),
    ]


@dataclass
class BoostedTrees:
    """Trees of depth two fitted one after the other on what is left to explain."""

    rounds: int = 40
    rate: float = 0.3
    trees: list[tuple] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> BoostedTrees:
        """Learn from different rows; ``counts`` tells how often each was found."""
        score = np.zeros(len(rows))
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = counts * (labels - chance), counts * chance * (1 - chance)
            feature, cut = self._split(rows, slope, bend)
            sides = []
            for side in (rows[:, feature] <= cut, rows[:, feature] > cut):
                inner, at = self._split(rows[side], slope[side], bend[side])
                low = side & (rows[:, inner] <= at)
                high = side & ~low
                sides.append((inner, at, self._leaf(slope[low], bend[low]), self._leaf(slope[high], bend[high])))
            self.trees.append((feature, cut, *sides))
            score += self._one(self.trees[-1], rows)
        return self

    def _leaf(self, slope: np.ndarray, bend: np.ndarray) -> float:
        return self.rate * slope.sum() / (bend.sum() + 1)

    @staticmethod
    def _split(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float]:
        best = (-1.0, 0, 0.0)
        for feature in range(rows.shape[1]):
            for cut in np.unique(rows[:, feature])[:-1]:
                low = rows[:, feature] <= cut
                gain = slope[low].sum() ** 2 / (bend[low].sum() + 1) + slope[~low].sum() ** 2 / (bend[~low].sum() + 1)
                best = max(best, (gain, feature, float(cut)))
        return best[1], best[2]

    @staticmethod
    def _one(tree: tuple, rows: np.ndarray) -> np.ndarray:
        feature, cut, low, high = tree
        leaf = lambda side: np.where(rows[:, side[0]] <= side[1], side[2], side[3])
        return np.where(rows[:, feature] <= cut, leaf(low), leaf(high))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(self._one(tree, rows) for tree in self.trees)))


@dataclass(frozen=True)
class SpanSelector:
    """Fitted trees and the least probability at which each kind is selected."""

    trees: BoostedTrees | None
    thresholds: tuple[float, ...]

    def select(self, text: str) -> list[Span]:
        """Strict spans and the selected proposals, by start and kind."""
        taken = strict_spans(text)
        wide = [span for span in proposals(text, taken) if not ruled_out(text, span)] if self.trees else []
        if wide:
            scores = self.trees.probability(np.array([span_features(text, span) for span in wide]))
            # Of proposals that overlap, the most probable one is selected.
            chosen: list[Span] = []
            for score, span in sorted(zip(-scores, wide)):
                free = all(span[2] <= other[0] or other[2] <= span[0] for other in chosen)
                if free and -score >= self.thresholds[span[1]]:
                    chosen.append(span)
            taken = sorted(taken + chosen)
        return taken


def _examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """Proposals of which it is certain whether they stand for personal data, and whether they do.

    Strict phone numbers lose their plus sign and country code, cards and IP
    addresses get another separator, and e-mail addresses another @, so that the
    rules no longer find them.
    """
    strict = strict_spans(text)
    for start, kind, end in strict:
        value = text[start:end]
        if kind == 0:
            local, host = value.split("@")
            at, dot = _WIDE_FORMS[len(value) % len(_WIDE_FORMS)]
            value = local + at + host.replace(".", dot)
        elif kind == 1:
            value = value.replace(".", ",")
        elif kind == 2:
            digits = value.replace(" ", "").replace("-", "")
            value = ".".join(digits[k : k + 4] for k in range(0, len(digits), 4))
        elif kind == 3:
            value = re.sub(r"^\+[0-9]{1,3}[ .-]*", "", value)
        changed = text[max(0, start - 12) : start] + value + text[end : end + 2]
        for span in proposals(changed, []):
            if span[1] == kind and not ruled_out(changed, span):
                yield span_features(changed, span), True
    for span in proposals(text, strict):
        if ruled_out(text, span):
            yield span_features(text, span), False


def fit(documents: DataFrame) -> SpanSelector:
    """Learn from the examples in all documents.

    Spark counts equal examples.  The trees and thresholds are set on the different
    ones with their counts, which a few short numbers each keep few.
    """
    # A quarter of the texts sets the thresholds; copies of a text go to one side.
    held_out = F.pmod(F.xxhash64(F.lit("held"), "text"), F.lit(4)) == 0
    source = documents.select(F.col("text").cast("string")).where("text is not null").withColumn("held", held_out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = zip(part.column("text").to_pylist(), part.column("held").to_pylist())
            found = Counter((tuple(row), label, held) for text, held in rows for row, label in _examples(text))
            yield pa.RecordBatch.from_pydict(
                {
                    "features": pa.array([row for row, _, _ in found], pa.list_(pa.float64())),
                    "label": pa.array([label for _, label, _ in found], pa.bool_()),
                    "held": pa.array([held for _, _, held in found], pa.bool_()),
                    "n": pa.array(found.values(), pa.int64()),
                }
            )

    examples = source.mapInArrow(run, "features array<double>, label boolean, held boolean, n long")
    rows = examples.groupBy("features", "label", "held").agg(F.sum("n").alias("n")).collect()
    rows = sorted((tuple(row["features"]), row["label"], row["held"], row["n"]) for row in rows)
    labels = np.array([label for _, label, _, _ in rows], dtype=float)
    if not labels.any():
        return SpanSelector(None, (1.0,) * len(KINDS))
    values = np.array([features for features, _, _, _ in rows])
    held = np.array([held for _, _, held, _ in rows])
    counts = np.array([n for _, _, _, n in rows], dtype=float)
    # Too few texts for two sides: all examples serve both purposes.
    learned, held = (held | True, held | True) if held.all() or not held.any() else (~held, held)
    trees = BoostedTrees().fit(values[learned], labels[learned], counts[learned])
    return SpanSelector(
        trees, _thresholds(trees.probability(values[held]), values[held, 0], labels[held], counts[held])
    )


def _thresholds(scores: np.ndarray, kinds: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, ...]:
    """Per kind, the lowest score from which on selections are right often enough."""
    found = []
    for kind in range(len(KINDS)):
        own = np.flatnonzero(kinds == kind)
        own = own[np.argsort(-scores[own], kind="stable")]
        ranked = scores[own]
        precision = np.cumsum(labels[own] * counts[own]) / np.cumsum(counts[own])
        # Equal scores are selected together, so only the last of them counts.
        last = np.append(ranked[1:] < ranked[:-1], True)[: len(ranked)]
        good = np.flatnonzero((precision >= PRECISION) & last)
        found.append(max(0.5, float(ranked[good[-1]])) if len(good) else 2.0)
    return tuple(found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_spans(documents: DataFrame, selector: SpanSelector) -> DataFrame:
    """Per document: strict spans per kind, and all strict and selected spans as text."""
    shared = documents.sparkSession.sparkContext.broadcast(selector)
    counts = [f"n_{kind}" for kind in KINDS]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            strict = [strict_spans(text) for text in texts]
            columns = [part.column("doc_id")]
            for kind in range(len(KINDS)):
                columns.append(pa.array([sum(span[1] == kind for span in row) for row in strict], pa.int64()))
            columns.append(pa.array(map(_written, strict), pa.string()))
            columns.append(pa.array([_written(shared.value.select(text)) for text in texts], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *counts, "strict_spans", "spans"])

    source = documents.select("doc_id", F.col("text").cast("string"))
    kind = source.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in counts)
    return source.mapInArrow(run, f"doc_id {kind}, {numbers}, strict_spans string, spans string")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Fit on the documents and report every document's spans."""
    found = find_spans(documents, fit(documents))
    return found.withColumn("base_sha256", F.sha2("strict_spans", 256)).drop("strict_spans")


def redact_text(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind; of spans that overlap, the first names the whole."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; null texts stay null."""
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents))
    place = documents.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [
                text if text is None else redact_text(text, shared.value.select(text))
                for text in part.column("text").to_pylist()
            ]
            columns = [*part.columns]
            columns[place] = pa.array(texts, part.column("text").type)
            yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return documents.mapInArrow(run, documents.schema)
