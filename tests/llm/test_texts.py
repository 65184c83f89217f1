"""Corpus jobs against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketframe.llm import (
    byte_bpe,
    chat,
    decontamination,
    language_id,
    line_frequency,
    minhash,
    personal_data,
    scratch,
    suffix_dedup,
    token_counts,
    token_files,
)

STORY = " ".join(f"word{k * 7 % 61} step{k * 5 % 43}" for k in range(60))
LONG = " ".join(f"l{k}" for k in range(30_000))

#: Made up for the tests: null, empty and very long texts, copies, near copies, shared passages.
TEXTS = [
    (1, STORY),
    (2, STORY),
    (3, STORY.replace("word7 ", "other ")),
    (4, None),
    (5, ""),
    (6, "   \n\t "),
    (7, LONG),
    (8, "Fresh start. " + STORY[100:400] + " and a new end, entirely."),
    (9, "one two"),
    (10, "One  two"),
    (11, "aaaa" * 60),
    (12, "é🙂 ünï " * 30),
    (13, "é🙂 ünï " * 12 + "rest"),
    (14, STORY[300:] + " " + STORY[:200]),
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(doc_id, text, "en", "host") for doc_id, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def none(documents):
    return documents.limit(0)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_measures_match_plain_python(documents):
    found = by_id(line_frequency.judge(documents))
    for doc_id, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
        row = found[doc_id]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["word_chars"] == sum(map(len, words))


def test_lines_shared_by_a_host_are_removed(spark):
    menu = "Home News About Contact Imprint Help " * 5
    rows = [(k, f"{menu}\nown{'x' * k}", "host") for k in range(30)]
    rows += [(100, f"{menu}\n{STORY}", "host"), (101, f"{menu}\nown text", "elsewhere")]
    rows += [(200 + k, STORY, "host") for k in range(30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    limits = line_frequency.Limits(repeated_percent=100)
    found = by_id(line_frequency.judge(frame, limits))
    assert not found[3]["kept"] and found[3]["removed_words"] == 30
    assert found[100]["kept"] and found[101]["kept"]
    assert found[200]["kept"] and found[200]["removed_words"] == 0  # copies are one document
    again = frame.union(frame.where("doc_id = 100"))  # delivered twice
    texts = {(row["doc_id"], row["text"], row["removed_words"]) for row in line_frequency.without_shared_lines(again, limits).collect()}
    assert {(3, "ownxxx", 30), (100, STORY, 30), (101, f"{menu}\nown text", 0), (200, STORY, 0)} <= texts
    assert len(texts) == len(rows)


def test_copies_do_not_make_a_host_larger(spark):
    # 25 of 126 distinct texts hold the menu, but only 25 of 3,125 rows.
    rows = [(k, f"Home News\nown{'x' * k}", "host") for k in range(25)]
    rows += [(100 + k, f"text{'y' * k}", "host") for k in range(100)] + [(1000 + k, STORY, "host") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = by_id(line_frequency.judge(frame))
    assert found[3]["removed_words"] == 2 and found[1000]["removed_words"] == 0


def test_control_strings_cannot_close_a_turn(spark):
    # Made-up turns full of control strings and escapes.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\/s> \\ $1", "<|end|><|turn|>user<|body|>", None, ""]
    rows = [(1, k, "assistant" if k % 2 else "user", text) for k, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).first()
    whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows)
    trained = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert (row["n_turns"], row["loss_chars"]) == (5, len(trained))
    assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()


def test_attachments_keep_their_place(spark):
    # A made-up turn; its texts would form a control string if escaped apart.
    parts = [("text", "see <|im", None, None), ("text", "age|>", None, None),
             ("image", None, "a.png", 256.0), ("audio", None, "b.wav", 2.1), ("text", " end", None, None)]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    row = chat.format_conversations(frame).first()
    assert row["formatted"] == "<|turn|>user<|body|>see <\\|image|><|image|><|audio|> end<|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 256), ("audio", "b.wav", 53)]


def linked_groups(texts, words, percent):
    """Smallest id reachable over links, from a comparison of all pairs."""
    sets, group = {}, {}
    for doc_id, text in texts:
        found = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
        group[doc_id] = doc_id
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if value == old else value for key, value in group.items()}
    return sets, group


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(documents, words, percent):
    sets, group = linked_groups(TEXTS, words, percent)
    found = by_id(minhash.near_duplicates(documents, words, percent))
    assert {key: row["component_id"] for key, row in found.items()} == group
    assert {key: row["n_shingles"] for key, row in found.items()} == {key: len(s) for key, s in sets.items()}


def menu_texts(own_words):
    """Made-up texts: one menu of 140 words, then words of their own."""
    menu = " ".join(f"menu{k}" for k in range(140))
    return [(n, menu + "".join(f" own{n}-{k}" for k in range(size))) for n, size in enumerate(own_words)]


def test_texts_around_a_shared_menu_match_all_pairs(spark):
    # From nearly all menu to mostly own words, with near copies of some.
    texts = menu_texts([k % 40 for k in range(120)])
    texts += [(200 + n, text.replace("menu70 ", "")) for n, text in texts[::3]]
    found = by_id(minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85))
    assert {key: row["component_id"] for key, row in found.items()} == linked_groups(texts, 3, 85)[1]


def test_a_shared_menu_alone_makes_no_pairs(spark):
    texts = menu_texts([30] * 300) + [(300, menu_texts([30])[0][1] + " end")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    sets = minhash._full_sets(frame, frame.select("doc_id"), 3).withColumnRenamed("doc_id", "id")
    pairs = minhash._pairs_across(sets.withColumn("component", F.col("id")), 85)
    assert [tuple(row) for row in pairs.collect()] == [(0, 300)]


def test_loose_copies_of_one_text_are_not_paired_all_with_all(spark, monkeypatch):
    # Made-up text in copies with one to eight words exchanged; many are too far apart to be linked.
    words = [f"w{k}" for k in range(150)]
    texts = [(0, " ".join(words))]
    for n in range(1, 241):
        places = {(n * 37 + turn * 19) % 150 for turn in range(1 + n % 8)}
        texts.append((n, " ".join(f"new{n}-{k}" if k in places else word for k, word in enumerate(words))))
    made, pairs_across = [], minhash._pairs_across

    def counted(*given):
        pairs = pairs_across(*given)
        made.append(pairs.count())
        return pairs

    monkeypatch.setattr(minhash, "_pairs_across", counted)
    found = by_id(minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 3, 85))
    assert {key: row["component_id"] for key, row in found.items()} == linked_groups(texts, 3, 85)[1]
    assert made and made[0] < 4 * len(texts)


def test_parity_bits_never_overstate_a_difference(spark):
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join(words[:400]), " ".join(words[20:400]), " ".join(words), "w1 w2 w3", "w1 w2 w3"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = minhash._full_sets(frame, frame.select("doc_id"), 3)
    both = sets.alias("l").crossJoin(sets.alias("r")).select(
        F.col("l.shingles").alias("left"),
        F.col("r.shingles").alias("right"),
        minhash.differing_at_least(F.col("l.parity"), F.col("r.parity")).alias("bound"),
    )
    rows = both.collect()
    assert len(rows) == 25
    assert all(row["bound"] <= len(set(row["left"]) ^ set(row["right"])) for row in rows)
    assert max(row["bound"] for row in rows) > 300


def test_chains_of_near_duplicates_are_one_group(spark):
    # Each text drops some words of the one before, so only neighbours are alike.
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(words[8 * k : 8 * k + 200])) for k in range(20)]
    frame = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    assert {row["component_id"] for row in minhash.near_duplicates(frame).collect()} == {0}


def test_rows_that_share_an_id_are_judged_by_their_text(spark):
    other = " ".join(f"own{k}" for k in range(50))
    rows = [(1, STORY), (1, STORY), (2, STORY), (2, other), (3, "alone here"), (None, "no id"), (None, "none either")]
    kept = minhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[3:]]))
    unique = spark.createDataFrame([(1, STORY), (2, STORY), (3, other)], "doc_id long, text string")
    assert set(by_id(minhash.keep_one_of_each_group(unique))) == {1, 3}


def test_strict_personal_data_and_redaction(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b+c@mail.example.com, 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 tel +1 (555) 555-0100."
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.strict_spans(text)] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
    ]
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    changed = by_id(personal_data.redact(frame))
    assert changed[1]["text"] == "é mail <EMAIL>, 10.0.0.256 <IP> card <CARD> tel <PHONE>."
    assert (changed[2]["text"], changed[3]["text"]) == (None, "")


def test_trees_learn_numbers_without_country_code(spark):
    # Made-up phone numbers with one, and dates and amounts that are none.
    rows = [(k, f"call +1 ({200 + k}) 555-{1000 + k} now or pay {k} 2000 31 {k % 12}") for k in range(300)]
    selector = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "please call (321) 555-7777 now"
    assert [text[a:b] for a, _, b in selector.select(text)] == ["(321) 555-7777"]
    assert selector.select("or pay 17 2000 31 5") == []


def test_trees_learn_from_all_of_a_long_text(spark):
    # Made-up addresses, followed by phone numbers, dates and amounts.
    many = " ".join(f"n{k}@mail.example.com" for k in range(30))
    rows = [(k, f"{many} call +1 ({200 + k}) 555-{1000 + k} now or pay {k} 2000 31 {k % 12}") for k in range(100)]
    selector = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "please call (321) 555-7777 now"
    assert [text[a:b] for a, _, b in selector.select(text)] == ["(321) 555-7777"]


def test_numbers_without_country_code_are_no_counterexamples(spark):
    # Made-up phone numbers, most of them without a country code, dates and amounts.
    rows = [(k, f"call +1 ({200 + k}) 555-{1000 + k} now, paid 2019-04-{10 + k % 20}") for k in range(100)]
    rows += [(100 + k, f"call ({200 + k}) 555-{3000 + k} now, costs $ 120 {100 + k} 500") for k in range(400)]
    selector = personal_data.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "call (321) 555-7777 now, paid 2021-05-17, costs $ 120 321 500"
    assert [text[a:b] for a, _, b in selector.select(text)] == ["(321) 555-7777"]


def test_addresses_written_around_the_rules_are_redacted(spark):
    # Made-up addresses and prices.
    rows = [(k, f"mail {'n' * (k % 9 + 1)}.{k}@mail{k}.example.com today, {k} @ {k}.50 each") for k in range(200)]
    forms = ["jo.doe [at] host.org", "jo @ host.org", "jo(at)host.org", "jo at host dot org", "jo [at] host [dot] org"]
    rows += [(1000 + k, f"write to {form} today") for k, form in enumerate(forms)] + [(2000, "buy 3 @ 4.50 each, look at it")]
    found = by_id(personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {found[1000 + k]["text"] for k in range(len(forms))} == {"write to <EMAIL> today"}
    assert found[2000]["text"] == "buy 3 @ 4.50 each, look at it"


def test_repeated_bytes_match_plain_python(documents, monkeypatch):
    first: dict[bytes, int] = {}
    data = {doc_id: (text or "").encode() for doc_id, text in TEXTS}
    size = suffix_dedup.LENGTH
    for doc_id, text in data.items():
        for k in range(len(text) - size + 1):
            first.setdefault(text[k : k + size], doc_id)
    found = by_id(suffix_dedup.remove_repeated(documents))
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for k in range(len(text) - size + 1):
            if first[text[k : k + size]] < doc_id:
                gone[k : k + size] = b"\1" * size
        assert bytes(found[doc_id]["kept"]) == bytes(b for b, g in zip(text, gone) if not g), doc_id


def test_suffix_array_sorts_suffixes():
    for text in (b"", b"a", b"banana", b"aaaa", b"abab" * 9, bytes(range(256)), "é🙂é".encode() * 3):
        assert suffix_dedup.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_many_contexts_are_searched_by_blocks_of_whole_grams():
    # Made up: every gram is read with 40 contexts, half of which share one side of it.
    draw = random.Random(5)
    word = lambda size: bytes(draw.randrange(97, 123) for _ in range(size))
    reach, rows = suffix_dedup.REACH, []
    for gram in range(60):
        middle, side = word(suffix_dedup.GRAM), word(reach)
        rows += [(gram, doc, 7 * doc, reach, word(reach - 1) + bytes([128 + doc]) + middle + (side if doc % 2 else word(reach))) for doc in range(40)]
    names = ["gram", "doc_id", "start", "at", "bytes"]
    batch = pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))
    found = list(suffix_dedup._runs_among(batch.slice(40)))
    assert len(found) > 1
    # All but the smallest document of each gram lose the shared side with its gram.
    runs = sorted((r["doc_id"], r["start"], r["stop"]) for part in found for r in part.to_pylist())
    assert runs == sorted((doc, 7 * doc + reach, 7 * doc + 82) for _ in range(59) for doc in range(3, 40, 2))


def test_shared_word_beginnings_give_the_best_cut():
    scores = {"▁": -3.0, "▁ab": -4.0, "a": -2.0, "b": -2.5, "bc": -1.0, "c": -2.0, "abc": -3.5}
    counter = token_counts.UnigramCounter(scores)
    words = ["ab", "abc", "abcabc", "b", "", "x", "éa"]
    counter.learn(words)

    def best(text):
        if not text:
            return 0.0, 0
        size = len(text[-1].encode())
        options = [(best(text[:-1])[0] + token_counts.BYTE_SCORE * size, best(text[:-1])[1] + size)]
        options += [(best(text[:k])[0] + scores[text[k:]], best(text[:k])[1] + 1) for k in range(len(text)) if text[k:] in scores]
        return max(options)

    assert {word: counter.counts[word] for word in words} == {word: best("▁" + word)[1] for word in words}


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return folder


def test_byte_level_ids_equal_another_library(documents, vocabularies):
    tiktoken = pytest.importorskip("tiktoken")
    import base64

    path = os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    from marketframe.llm.subwords import BYTE_LEVEL_PATTERN

    other = tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(documents, path), path))
    ends = by_id(byte_bpe.encode(documents, path, offsets=True))
    for doc_id, text in TEXTS:
        assert found[doc_id]["token_ids"] == other.encode_ordinary(text or "") == ends[doc_id]["token_ids"]
        assert bytes(found[doc_id]["decoded"]) == (text or "").encode()
        assert (ends[doc_id]["token_ends"] or [0])[-1] == len((text or "").encode())


def test_token_files_hold_the_corpus_in_order(spark, documents, none, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    files = token_files.write(documents.repartition(5), path, scratch.new_folder(spark, "tokens"))
    found, start = by_id(token_files.checksums(spark, files)), 0
    for doc_id, text in TEXTS:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        data = b"".join(k.to_bytes(4, "little") for k in ids)
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(data))
        start += len(ids)
    empty = token_files.write(none, path, scratch.new_folder(spark, "tokens"))
    assert token_files.checksums(spark, empty).count() == 0


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARACTERS, 50])
def test_passages_match_plain_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    items = [("a", STORY[50:300]), ("b", "One TWO!"), ("c", None), ("d", "..."), (None, STORY[200:330]), ("a", "zebra")]
    frame = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontamination.contamination(documents, frame))
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    for doc_id, text in TEXTS:
        words, hit, owners = cut(text), set(), set()
        for item, content in items:
            wanted = cut(content)
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[k : k + 10]
                for p in range(len(words) - len(window) + 1):
                    if words[p] == window[0] and words[p : p + len(window)] == window:
                        hit.update(range(p, p + len(window)))
                        owners |= {item} - {None}
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(owners)), doc_id
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest()


def test_languages_of_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"]
    rows = spark.read.parquet(f"{folder}/sf0.01/documents.parquet")
    found = language_id.languages_learned_from_labels(rows).join(rows.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_texts_without_letters_have_no_language(spark, documents):
    rows = documents.union(spark.createDataFrame([(50, "12 ... !!", "en", "h"), (51, "Привет", None, None)], documents.schema))
    found = by_id(language_id.languages_learned_from_labels(rows))
    assert {found[k]["lang_pred"] for k in (4, 5, 6, 50)} == {"und"}
    assert found[1]["lang_pred"] == "en"


def test_texts_in_languages_never_learned_are_dropped(spark):
    folder = os.environ["TEST_DATA_DIR"]
    rows = spark.read.parquet(f"{folder}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test: Russian, letter noise, and an English text without a label.
    noise = " ".join(hashlib.md5(bytes([k])).hexdigest().translate(str.maketrans("0123456789", "qxzjkvwypg")) for k in range(40))
    english = rows.where("lang = 'en' and length(text) > 500").orderBy("doc_id").first()["text"]
    odd = [(-1, "Съешь ещё этих мягких французских булок, да выпей чаю. " * 3, None), (-2, noise, None), (-3, english, None)]
    kept = by_id(language_id.drop_unknown_languages(rows.union(spark.createDataFrame(odd, rows.schema))))
    assert not kept.keys() & {-1, -2}
    assert kept[-3]["lang"] == "en"
    assert len(kept) - 1 >= 0.99 * rows.where(F.col("text").rlike(r"\p{L}")).count()


def test_lowest_known_score_comes_from_all_held_out_texts(spark):
    # Made-up texts of random letters; the model gives each a score of its own.
    letters = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    rows = spark.range(60_000).select(F.col("id").alias("doc_id"), letters.alias("text"), F.lit("en").alias("lang"))
    weights = np.random.default_rng(5).normal(0, 0.01, (language_id.BUCKETS, 1)).astype(np.float32)
    model = language_id.LanguageModel(("en",), weights, np.zeros(1, np.float32))
    texts = [row["text"] for row in rows.where(language_id.held_out()).select("text").collect()]
    scores = np.sort(np.concatenate([model.predict(texts[k : k + 64])[1] for k in range(0, len(texts), 64)]))
    wanted = scores[int(np.ceil(language_id.KNOWN_MISSED * len(scores))) - 1]
    assert abs(language_id.lowest_known_score(rows, model) + 1e-4 - wanted) < 1e-6


def test_texts_stay_where_no_language_is_labelled(documents):
    kept = by_id(language_id.drop_unknown_languages(documents.withColumn("lang", F.lit(None).cast("string"))))
    assert set(kept) == {doc_id for doc_id, text in TEXTS if any(map(str.isalpha, text or ""))}


def test_empty_tables_give_empty_results(spark, none):
    items = spark.createDataFrame([("a", "b c")], "item_id string, text string")
    for result in (
        line_frequency.judge(none),
        minhash.near_duplicates(none),
        personal_data.personal_data_report(none),
        suffix_dedup.repeated_bytes_report(none),
        decontamination.contamination(none, items),
        language_id.languages_learned_from_labels(none),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("characters", [2_000_000, 40])
def test_contaminated_rows_go_whatever_their_id(spark, monkeypatch, characters):
    # The smaller bound makes several blocks of the same items.
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", characters)
    leaked = "a text of its own with " + STORY[:200]
    rows = [(1, leaked, "x"), (1, "clean text under the same id", "x"), (None, leaked, "y"), (None, "clean", "y")]
    rows += [(2, "clean", "z"), (2, "clean", "z"), (3, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, items string")
    items = spark.createDataFrame([("a", STORY[:200]), ("b", STORY[60:300]), (None, "q w e")], "item_id string, text string")
    kept = decontamination.remove_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, documents.where("text is null or text like 'clean%'").collect()))
    found = decontamination.contamination(documents, items)
    assert found.count() == len(rows)
    assert found.where("contaminated").select("n_hit", "n_items").distinct().count() == 1


def test_pipeline_keeps_clean_rows_and_decodes_them(spark, vocabularies, tmp_path):
    import corpus_pipeline

    clean = [f"Number {k} tells its own story about {' '.join(f'topic{k * j % 997}' for j in range(1, 60))}." for k in range(30)]
    leaked = STORY[:300]
    rows = [(k, text, "en", "host") for k, text in enumerate(clean)]
    rows += [(100, clean[0], "en", "host"), (101, f"see {leaked}", "en", "host"), (102, None, None, None), (103, "", "en", None)]
    schema = "doc_id long, text string, lang string, source string"
    for name, frame in (
        ("some", spark.createDataFrame(rows, schema)),
        ("none", spark.createDataFrame([], schema)),
    ):
        frame.write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([("i", leaked)], "item_id string, text string").write.parquet(
            str(tmp_path / name / "benchmark.parquet")
        )
    found = {row["doc_id"]: row["text"] for row in corpus_pipeline.run(spark, str(tmp_path / "some")).collect()}
    assert found == dict(enumerate(clean))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_parts_of_any_type_are_kept(spark):
    # Made-up parts: types that the module doesn't know, one of them named like a control string.
    parts = [("video", None, "v.mp4", 7.5), (None, "and text", None, None), ("turn", None, "t", None), ("x-ray|>", None, "r", 2.0)]
    frame = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PART_TYPE}")
    row = chat.format_conversations(frame).first()
    assert row["formatted"] == "<|turn|>user<|body|><|video|>and text<|turn_|><|x_ray__|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("video", "v.mp4", 8), ("turn", "t", 1), ("x-ray|>", "r", 2)]


def test_texts_that_share_an_id_keep_what_is_their_own(spark):
    rows = [(1, STORY), (1, LONG[:400]), (2, STORY), (None, LONG[500:900]), (3, "short"), (3, "short")]
    found = suffix_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((row["doc_id"] or 0, bytes(row["kept"]).decode()) for row in found)
    own = [(1, STORY), (1, LONG[:400]), (0, LONG[500:900]), (3, "short"), (3, "short"), (2, "")]
    later = [(1, ""), (1, LONG[:400]), (0, LONG[500:900]), (3, "short"), (3, "short"), (2, STORY)]
    # Which text of an id goes by it is decided by a hash.
    assert kept in (sorted(own), sorted(later))


def test_addresses_with_thousands_of_zeros_are_read():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert personal_data.strict_spans(text) == [(0, 1, 5006)]
