"""Periodic runs against a version that tries every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import pytest

from marketframe.llm.periodic_runs import collapse_runs, runs_report


def all_runs(words):
    """Every run by definition: ``start, length, period``."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        place = period
        while place < len(words):
            start = place - period
            while place < len(words) and words[place] == words[place - period]:
                place += 1
            run = words[start:place]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(24, 3 * period) and not shorter:
                found.append((start, len(run), period))
            place += 1
    return sorted(found)


def without_repeats(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def made_up_texts():
    """Texts with loops of all lengths, nested and touching ones included."""
    draw = random.Random(7)
    texts = [None, "", " \n\t ", "a", "a " * 23, "a " * 24, "a b " * 12, "x\ty\nz " * 7 + "x", "loop " * 5000]
    texts.append("\u00a0 ".join(["caf\u00e9"] * 30))
    for _ in range(150):
        words = []
        while len(words) < draw.choice([40, 200, 500]):
            unit = [str(draw.randrange(draw.choice([1, 2, 3, 60]))) for _ in range(draw.randint(1, 70))]
            words += (unit * draw.randint(1, 6))[: draw.randint(1, 300)]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def documents(spark):
    # Every text comes twice, under an id of its own and one that all copies share.
    rows = [(k, text) for k, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, *[(-1, text) for _, text in rows]], "doc_id long, text string")


def test_runs_equal_those_of_every_period(documents):
    rows = [row for row in runs_report(documents).collect() if row["doc_id"] >= 0]
    assert len(rows) == len(made_up_texts())
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", made_up_texts()[row["doc_id"]] or "")
        runs = all_runs(words)
        assert row["n_runs"] == len(runs)
        top = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        assert (row["start"], row["length"], row["period"]) == top
        assert row["exponent_milli"] == (1000 * top[1] // top[2] if runs else None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(without_repeats(words, runs).encode()).hexdigest()


def test_copies_get_equal_results(documents):
    def results(ids):
        rows = runs_report(documents.where(ids)).drop("doc_id").collect()
        return sorted(map(str, rows))

    assert results("doc_id = -1") == results("doc_id >= 0")


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    rows = spark.createDataFrame([(1, "go " * 30 + "on", "old", 5)], "doc_id long, text string, runs string, place int")
    found = collapse_runs(rows)
    assert found.columns == ["doc_id", "text", "place", "runs"]
    assert [tuple(run) for run in found.first()["runs"]] == [(0, 30, 1)]
    assert (found.first()["text"], found.first()["place"]) == ("go on", 5)
    assert collapse_runs(rows.limit(0)).count() == 0
