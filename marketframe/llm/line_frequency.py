"""Quality rules for web text: lines that many documents of a host share.

Menus, notices and other boilerplate repeat over a host's documents.  Each
document's lines are normalised and hashed; a line found in too many distinct
documents of its host is removed, and a document that has little left is
rejected.  Exact copies of one text count as one document, so a text isn't
taken for boilerplate because it was crawled often.

Plain rules on repetition within a document come first.  All of it runs on
Spark's built-in functions.

A null text has no words and no lines and fails the plain rules.  A null source
is a host of its own.  Rows that share an id are judged row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.expressions import SPACES, let, split_words

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """When a document is rejected.

    A line is boilerplate if at least ``line_documents`` distinct documents and
    ``line_share`` of its host's documents hold it.  A document is depleted if
    boilerplate makes up more than ``removed_share`` of its words and fewer
    than ``min_words`` remain.
    """

    min_words: int = 20
    repeated_percent: int = 30
    line_documents: int = 20
    line_share: float = 0.01
    removed_share: float = 0.5


def repeated_window_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of ``size`` words that occur twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda rows: count(let(repeated(rows), F.sort_array)))

    def repeated(rows: Column) -> Column:
        same = lambda row, i: (row["h"] == F.get(rows, i - 1)["h"]) | (row["h"] == F.get(rows, i + 1)["h"])
        marked = F.transform(rows, lambda row, i: F.when(same(row, i), row["i"]))
        return F.filter(marked, lambda i: i.isNotNull())

    def count(starts: Column) -> Column:
        """Each window adds its words up to the start of the next one."""
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda i, k: F.least(F.lit(size), F.coalesce(F.get(s, k + 1) - i, F.lit(size)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    hashes = lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size))
    )
    none = F.lit(0).cast("long")
    return let(
        words,
        lambda w: F.when(F.size(w) <= size, none).otherwise(
            let(
                hashes(w),
                lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), none).otherwise(covered(h)),
            )
        ),
    )


def text_measures(text: Column) -> dict[str, Column]:
    """Word, symbol, line and repetition counts of a text."""
    text = F.coalesce(text, F.lit(""))
    letters = F.length(F.translate(text, SPACES, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    return {
        "n_words": let(split_words(text), F.size).cast("long"),
        "word_chars": letters.cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(split_words(text)),
    }


def normalised_lines(text: Column) -> Column:
    """``hash, words, place`` of each line with a word: lower case, digits and spacing levelled."""
    level = lambda line: F.regexp_replace(
        F.regexp_replace(F.lower(F.trim(line, F.lit(SPACES))), r"[0-9]+", "0"), r"[ \t\x0B\f\r]+", " "
    )
    lines = F.transform(
        F.split(text, "\n"), lambda line, place: F.struct(level(line).alias("line"), place.alias("place"))
    )
    return F.transform(
        F.filter(lines, lambda row: row["line"] != ""),
        lambda row: F.struct(
            F.xxhash64(row["line"]).alias("hash"),
            (F.length(row["line"]) - F.length(F.translate(row["line"], " ", "")) + 1).cast("long").alias("words"),
            row["place"].alias("place"),
        ),
    )


def _without_places(text: Column, places: Column) -> Column:
    """The text without the lines at these places."""
    return let(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places), lambda place: F.get(lines, place)
            ),
            "\n",
        ),
    )


def without_shared_lines(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents without the lines that many of their host share.

    Columns stay as they came, but for ``text``; ``removed_words`` counts the
    words of the removed lines.
    """
    # These name a row's text in its host; equal rows lose the same lines.
    keys = ["_row", "_host", "_copy"]
    keyed = documents.select(
        "*",
        F.xxhash64("doc_id").alias("_row"),
        F.coalesce("source", F.lit("")).alias("_host"),
        F.xxhash64("text").alias("_copy"),
    )
    lines = keyed.select(*keys, F.explode(normalised_lines(F.col("text"))).alias("line")).select(*keys, "line.*")
    texts = keyed.where(F.col("text").isNotNull()).select("_host", "_copy").distinct()
    sizes = texts.groupBy("_host").agg(F.count("*").alias("documents"))
    shared = (
        lines.select("_host", "hash", "_copy")
        .distinct()
        .groupBy("_host", "hash")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= limits.line_documents)
        .join(sizes, "_host")
        .where(F.col("n") >= limits.line_share * F.col("documents"))
        .select("_host", "hash")
    )
    # A set, because a row that was delivered twice has each line twice here.
    removed = (
        lines.join(shared, ["_host", "hash"])
        .groupBy(*keys)
        .agg(F.collect_set(F.struct("place", "words")).alias("_removed"))
        .select(
            *keys,
            F.col("_removed.place").alias("_places"),
            F.aggregate("_removed", F.lit(0).cast("long"), lambda total, row: total + row["words"]).alias("_words"),
        )
    )
    left = F.when(F.col("_places").isNull(), F.col("text")).otherwise(_without_places(F.col("text"), F.col("_places")))
    return keyed.join(removed, keys, "left").select(
        *[left.alias(name) if name == "text" else F.col(name) for name in documents.columns],
        F.coalesce("_words", F.lit(0).cast("long")).alias("removed_words"),
    )


def judge(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Measures, words in removed lines, and whether each document is kept."""
    source = documents.select("doc_id", F.col("text").cast("string"), F.col("source").cast("string"))
    measures = text_measures(F.col("text"))
    measured = source.select("*", *[value.alias(name) for name, value in measures.items()])
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.col("removed_words")
    depleted = (left < limits.min_words) & (
        F.col("removed_words") > limits.removed_share * F.col("n_words")
    )
    return (
        without_shared_lines(measured, limits)
        .select("doc_id", *measures, "removed_words")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
    )
