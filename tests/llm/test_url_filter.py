"""Address rules against plain Python, and the address model on held-out made-up addresses."""

from __future__ import annotations

import random

from marketframe.llm import url_filter
from marketframe.llm.url_filter import Rule

RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
]

#: Made up: address, host, path and the rule that decides.
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("no scheme.com/en/", "", "", None),
    ("http://", "", "", None),
    ("http://Example.COM/en/1?x=/fr/#top", "example.com", "/en/1", "example.com/en/"),
    ("https://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/"),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/"),
    ("http://example.com?/en/", "example.com", "", None),
    ("http://a.net/es", "a.net", "/es", None),
    ("http://a.net/es/x://y.com/en/", "a.net", "/es/x://y.com/en/", "net/es/"),
    ("x\nhttp://a.net/es/\n2", "a.net", "/es/\n2", "net/es/"),
    ("http://\u00c9cole.org/\U0001f642", "\u00c9cole.org", "/\U0001f642", None),
]


def test_longest_rule_decides(spark):
    rows = [(k, case[0], "old") for k, case in enumerate(CASES)] * 2
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict", "address_score"]
    verdicts = {rule.name: rule.verdict for rule in RULES}
    kept = found.collect()
    assert len(kept) == len(rows)
    for row in kept:
        _, host, path, rule = CASES[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdicts[rule] if rule else row["verdict"] in ("allow", "block")
        assert row["verdict"] == "allow" or host


def made_up_addresses(kind, count, top):
    draw = random.Random(f"{kind}{top}")
    words = {"good": ["garden", "school", "history", "recipes", "museum"], "bad": ["casino", "pills", "xxx", "bet", "loan"]}
    pick = lambda: draw.choice(words[kind])
    return [f"http://{pick()}-{pick()}{draw.randrange(99)}.{top}/{pick()}/{draw.randrange(9999)}" for _ in range(count)]


def test_model_tells_addresses_it_never_saw(spark):
    # Rules decide the hosts under .com and .net; those under .org are left to the model.
    rules = [Rule("allow", "com"), Rule("block", "net")]
    rows = [("learn", url) for url in made_up_addresses("good", 600, "com") + made_up_addresses("bad", 600, "net")]
    rows += [("learn", "http://museum-garden1.com/school/1")] * 5000
    rows += [(kind, url) for kind in ("good", "bad") for url in made_up_addresses(kind, 300, "org")]
    found = url_filter.judge(spark.createDataFrame(rows, "kind string, url string"), rules).collect()
    share = lambda kind, verdict: sum(r["verdict"] == verdict for r in found if r["kind"] == kind) / 300
    assert share("good", "allow") > 0.95
    assert share("bad", "block") > 0.95


def test_every_ruled_address_is_learned_once(spark):
    rows = [(kind, url) for kind, top in (("good", "com"), ("bad", "net")) for url in made_up_addresses(kind, 12_000, top)]
    rows += [("good", "http://museum-garden1.com/" + "school/" * 60)] * 2
    ruled = url_filter.apply_rules(spark.createDataFrame(rows, "kind string, url string"), [Rule("allow", "com"), Rule("block", "net")])
    different = {url.split("://")[1] for _, url in rows}
    # Every address ends once, so ends are counted as often as there are learned addresses.
    counts = url_filter.fit(ruled).counts[0]
    learned = counts.seen[counts.grams == url_filter.END[0]].sum()
    assert abs(learned / len(different) - (1 - 1 / url_filter.HELD_OUT)) < 0.02


def test_nothing_to_learn_from_keeps_everything(spark):
    pages = spark.createDataFrame([("http://a.org/x",), ("http://b.com/y",)], "url string")
    assert {row["verdict"] for row in url_filter.judge(pages, [Rule("allow", "com")]).collect()} == {"allow"}
    assert url_filter.judge(pages, []).count() == 2
    assert url_filter.judge(pages.limit(0), RULES).count() == 0
