"""Language identification with string kernels.

Two texts are alike when the same short character sequences occur in both.
The kernel counts the sequences of one to four characters present in both
(a blended spectrum of presence bits), divided by the root of the product of
their numbers.  Its Nyström form uses a bounded set of landmark texts, and one
ridge regression per language is fitted on a bounded labelled sample.

A prediction is a sum over landmarks, so the landmarks' presence bits and
weights are multiplied once into one matrix (sequences x languages); documents
are then scored by products with it, many at a time.

A text that is null or has no letter is ``und`` with score 0; so is every text
if no labelled row was there to learn from.  Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_slices

UNKNOWN = "und"
LONGEST = 4
BUCKETS = 1 << 16
#: About so many labelled documents are learned from and serve as landmarks,
#: spread evenly over the languages.
SAMPLE_ROWS = 1200
LANDMARKS = 240
RIDGE = 0.1
SCORED_TOGETHER = 64
#: Share of held-out texts in a learned language that may score too low to be recognised.
KNOWN_MISSED = 0.001


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter(
        (chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000
    )


def _sequences(text: str) -> np.ndarray:
    """Bucket of every sequence of up to four characters; other than letters count as one space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, dtype=np.uint32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    plain = np.where(letter, codes, 32)[keep].astype(np.uint32)
    value, found = np.zeros(len(plain), dtype=np.uint32), []
    for length in range(1, min(LONGEST, len(plain)) + 1):
        size = len(plain) - length + 1
        value = value[:size] * np.uint32(0x01000193) + plain[length - 1 :] + np.uint32(length)
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
        found.append(mixed >> np.uint32(16))
    return np.concatenate(found)


def _presence(texts: list[str | None]) -> np.ndarray:
    """One row of presence bits per text."""
    bits = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    for row, text in enumerate(texts):
        if text:
            bits[row, _sequences(text)] = 1
    return bits


@dataclass(frozen=True)
class LanguageModel:
    """Weights of every sequence and a constant for every language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    constants: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) per text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = _presence(texts)
        size = bits.sum(axis=1)
        values = bits @ self.weights / np.sqrt(np.maximum(size, 1))[:, None] + self.constants
        best = values.argmax(axis=1)
        score = np.clip((values.max(axis=1) + 1) / 2, 0, 1)
        names = [self.languages[k] if n else UNKNOWN for k, n in zip(best, size)]
        return names, np.where(size > 0, score, 0.0).astype(float)


def _normalised(packed: np.ndarray) -> np.ndarray:
    """Presence bits as numbers, each row divided by the root of its count."""
    bits = np.unpackbits(packed, axis=1).astype(np.float32)
    bits /= np.sqrt(np.maximum(bits.sum(axis=1), 1))[:, None]
    return bits


def fit_kernel_ridge(packed: np.ndarray, labels: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström landmarks (the first rows).

    Rows are packed presence bits; only the landmarks and a few rows at a time
    are unpacked.
    """
    languages = tuple(sorted(set(labels)))
    landmarks = _normalised(packed[:LANDMARKS])
    # The constant 1 in the kernel gives each language its own base value.
    parts = range(0, len(packed), SCORED_TOGETHER)
    across = np.concatenate([_normalised(packed[k : k + SCORED_TOGETHER]) @ landmarks.T for k in parts]) + 1
    among = across[: len(landmarks)]
    wanted = np.array([[1.0 if label == name else -1.0 for name in languages] for label in labels])
    system = across.T @ across + RIDGE * among + 1e-6 * np.eye(len(among))
    shares = np.linalg.solve(system.astype(float), across.T.astype(float) @ wanted)
    weights = landmarks.T @ shares.astype(np.float32)
    return LanguageModel(languages, weights, shares.sum(axis=0).astype(np.float32))


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from a sample of ``doc_id, text, lang`` rows.

    The sample is drawn by a hash of the id, so it is the same in every run.
    Texts become presence bits on the executors; the driver receives 8 KB a row.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.empty((BUCKETS, 0)), np.empty(0))
    share = SAMPLE_ROWS / len(counts)
    chance = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, share / n))]
    )
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.where(draw < chance[F.col("lang")]).select("doc_id", "lang", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, target=1 << 18):
            bits = _presence(part.column("text").to_pylist()).astype(bool)
            packed = [row.tobytes() for row in np.packbits(bits, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.string()),
                    part.column("lang"),
                    pa.array(packed, pa.binary()),
                ],
                ["doc_id", "lang", "bits"],
            )

    rows = sample.mapInArrow(run, "doc_id string, lang string, bits binary").collect()
    # Languages take turns, so that the landmarks cover them all alike.
    turns: dict[str, int] = {}
    keyed = []
    for row in sorted(rows, key=lambda row: (row["doc_id"] or "", bytes(row["bits"]))):
        turns[row["lang"]] = turns.get(row["lang"], 0) + 1
        keyed.append((turns[row["lang"]], row["lang"], bytes(row["bits"])))
    keyed.sort()
    packed = np.frombuffer(b"".join(bits for _, _, bits in keyed), dtype=np.uint8)
    return fit_kernel_ridge(packed.reshape(len(keyed), -1), [lang for _, lang, _ in keyed])


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of the documents plus ``lang_pred`` and ``lang_score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    source = documents.drop("lang_pred", "lang_score")
    names = [*source.columns, "lang_pred", "lang_score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            langs, scores = [], []
            for start in range(0, len(texts), SCORED_TOGETHER):
                found, score = shared.value.predict(texts[start : start + SCORED_TOGETHER])
                langs += found
                scores.append(score)
            added = [pa.array(langs, pa.string()), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names)

    schema = source.limit(0).select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"))
    return source.mapInArrow(run, schema.schema)


def held_out() -> F.Column:
    """Whether a document is kept out of learning: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def languages_learned_from_labels(documents: DataFrame) -> DataFrame:
    """Predict every document from a model of those not held out."""
    rows = documents.select("doc_id", "text", "lang")
    model = fit(rows.where(~held_out()))
    return predict(rows.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def lowest_known_score(documents: DataFrame, model: LanguageModel) -> float:
    """The score from which on a text counts as one of the learned languages.

    All but ``KNOWN_MISSED`` of the held-out texts whose label was predicted
    reach it; every one of them is scored.  It is 0 if none is labelled.
    """
    rows = documents.where(held_out() & F.col("lang").isNotNull())
    right = predict(rows.select("text", "lang"), model).where("lang = lang_pred")
    lowest = right.agg(F.percentile_approx("lang_score", KNOWN_MISSED, 100_000)).first()[0]
    # Sums differ in their last digits with the texts that are scored together.
    return (lowest or 0.0) - 1e-4


def drop_unknown_languages(documents: DataFrame) -> DataFrame:
    """Documents in a learned language, columns as they came; a null ``lang`` is filled.

    Without any label to learn from, every text that has a letter stays.
    """
    model = fit(documents.where(~held_out()))
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    known = predict(documents, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= lowest_known_score(documents, model))
    )
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*documents.columns)
