"""The trie of conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from marketframe.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string"


def plain_trie(conversations):
    members = defaultdict(list)
    whole = defaultdict(list)
    for conv_id, turns, _ in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        whole[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return Counter(
        (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            children[path], leaves[path], saved[path], digest(whole[path]),
        )
        for path, ids in members.items()
    )


def found_trie(spark, conversations):
    rows = conversation_trie.trie_report(spark.createDataFrame(conversations, SCHEMA)).collect()
    return Counter(tuple(row) for row in rows)


def test_trie_equals_plain_python(spark):
    draw = random.Random(3)
    # Made-up turns from few texts, so that conversations share beginnings of all lengths.
    turn = lambda depth: (("user", "assistant")[depth % 2], draw.choice(["yes", "no", "caf\u00e9 \U0001f642", None]))
    rows = [(k, [turn(depth) for depth in range(draw.randint(0, 7))], "x") for k in range(300)]
    rows += [(1000 + k, [("user", "copy"), (None, "")], None) for k in range(500)]
    rows += [(-5, None, None), (-5, [], None), (2000, [("us", "er")], None), (2001, [("user", "")], None)]
    assert found_trie(spark, rows) == plain_trie(rows)


def test_totals_cross_many_bands(spark):
    height = conversation_trie.BAND
    chain = [("user", str(depth)) for depth in range(height**2 + height + 3)]
    lengths = [0, 1, height - 1, height, height + 1, height**2 - 1, height**2, height**2 + 1, len(chain)]
    rows = [(length, chain[:length], None) for length in lengths]
    rows += [(1000 + length, [*chain[:length], ("user", "other")], None) for length in lengths]
    assert found_trie(spark, rows) == plain_trie(rows)


def test_conversations_that_end_at_one_node_are_digested_by_ranges(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", 7)
    rows = [(k * 3 - 50, [("user", "same")], None) for k in range(100)]
    assert found_trie(spark, rows) == plain_trie(rows)


def test_no_conversations_make_no_nodes(spark):
    assert not found_trie(spark, [])
