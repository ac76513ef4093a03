"""Text operators against plain rules, on small rows with nulls, empty texts, repeats and ties.

All personal data, credentials and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm.common import WordEncoder
from shelfrank.llm import (
    benchmark_leaks, class_model, ngram_join, personal_data, quality_forest,
    repeated_spans, secret_scan, sequence_packing, token_planes, warc,
)

DOCS = "doc_id bigint, text string, id string, spans int"


def words(n: int, seed: int, size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, near copies, and columns whose names the operators use themselves."""
    base = words(120, 1)
    near = [*base[:60], "other", *base[61:]]
    texts = [
        None, "", " \n ", "one two", "one two", " ".join(base), " ".join(base), " ".join(near),
        " ".join(words(3_000, 2)), "so so " * 300, "Mail é a.b@mail.example.org, +1 (201) 555-0123 or 10.0.0.1",
        'é token = "0123456789abcdef0123"',
    ]
    rows = [(k, text, "x", k) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


def test_personal_data_keeps_code_points(docs, empty):
    found = by_id(personal_data.find_personal_data(docs))
    spans = {s["kind"]: s["value"] for s in found[10]["spans"]}
    assert spans == {"email": "a.b@mail.example.org", "phone": "+1 (201) 555-0123", "ip": "10.0.0.1"}
    assert not found[0]["spans"] and not found[8]["spans"]
    assert personal_data.find_personal_data(empty).count() == 0


@pytest.mark.parametrize("text, kinds", [
    ("a@b@c.de", ["email"]), ("1.2.3.4.5.6.7.8 256.1.1.1", ["ip", "ip"]), ("4111 1111 1111 1111", ["card"]),
    ("4111 1111 1111 1112", []), ("iban GB82 WEST 1234 5698 7654 32", ["account"]), ("account: 1234567", ["account"]),
    ("https://me:pw@host/x", ["login"]), ("http://host.example/x", []),
])
def test_anchor_parsers(text, kinds):
    assert [kind for _, kind, _ in personal_data.find_spans(text)] == kinds


def test_secrets_match_plain_patterns(docs, empty, spark):
    found = by_id(secret_scan.find_secrets(docs))
    assert [s["kind"] for s in found[11]["spans"]] == ["assign", "hex"]
    text = by_id(docs)[11]["text"]
    assert all(text[s["start"] : s["end"]] == s["value"] for s in found[11]["spans"])
    clean = by_id(secret_scan.redact_secrets(docs))
    assert clean[11]["text"] == 'é [SECRET]"' and clean[0]["text"] is None and clean[8]["text"] == by_id(docs)[8]["text"]
    assert secret_scan.find_secrets(empty).count() == 0


def test_random_keys_stand_out_from_names(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(letters) for _ in range(64)) for _ in range(20)]
    names = ["_".join(rng.choice(["customer", "order", "total", "value", "page", "2024"]) for _ in range(10)) + "_2" for _ in range(20)]
    rows = [(k, f"see {value} there", "x", 0) for k, value in enumerate(keys + names)]
    found = by_id(secret_scan.find_secrets(spark.createDataFrame(rows, DOCS)))
    assert sum(bool(found[k]["spans"]) for k in range(20)) >= 17
    assert not any(found[k]["spans"] for k in range(20, 40))


def test_near_copies_link(docs, empty):
    groups = by_id(ngram_join.link_documents(docs))
    assert {k: r["component_id"] for k, r in groups.items()} == {k: {4: 3, 6: 5, 7: 5}.get(k, k) for k in range(12)}
    assert [groups[k]["n_shingles"] for k in (0, 1, 2, 3, 5, 9)] == [0, 0, 0, 1, 116, 1]
    assert sorted(r["doc_id"] for r in ngram_join.keep_one_of_each(docs).collect()) == [0, 1, 2, 3, 5, 8, 9, 10, 11]
    assert ngram_join.link_documents(empty).count() == 0


def test_copies_are_dropped_by_row(spark):
    """Two texts under one id, repeated rows, and rows without an id."""
    text, other = " ".join(words(60, 7)), " ".join(words(60, 8))
    rows = [(1, text, "a"), (2, text, "b"), (2, other, "c"), (3, text, "d"), (3, text, "d"), (None, text, "e"), (None, "only here", "f"), (None, "only here", "f"), (4, None, "g"), (4, None, "g")]
    left = ngram_join.keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string, hash string"))
    assert left.columns == ["doc_id", "text", "hash"]
    assert sorted(r["hash"] for r in left.collect()) == ["a", "c", "f", "g", "g"]


def test_exact_links_match_brute_force(spark):
    """Texts at the bound itself, among others that share many shingles."""
    rng, texts = random.Random(9), []
    for group in range(12):
        base = words(rng.choice([6, 12, 40, 150]), group)
        for _ in range(6):
            new = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 + 1)):
                new[rng.randrange(len(new))] = "other"
            texts.append(" ".join(new))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if 100 * len(one & two) >= 80 * len(one | two):
                    first[a] = min(first[a], first[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for exact in (True, False):
        got = by_id(ngram_join.link_documents(docs, exact=exact))
        assert [got[k]["component_id"] for k in range(len(texts))] == first


def test_blocked_product_counts_like_sets():
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 60, n).astype(np.uint64)) for n in rng.integers(20, 200, 40)]
    share = lambda a, b: len(np.intersect1d(a, b)) * 100 >= 80 * len(np.union1d(a, b))
    for left in (15, 40):
        right = rows if left == 40 else rows[left:]
        assert (ngram_join.multiply(rows, left) == [[share(a, b) for b in right] for a in rows[:left]]).all()


def test_repeats_match_brute_force(docs, empty):
    n = repeated_spans.LENGTH
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen: dict[bytes, int] = {}
    for _, text in texts:
        for k in range(len(text) - n + 1):
            seen[text[k : k + n]] = seen.get(text[k : k + n], 0) + 1
    got = by_id(repeated_spans.remove_repeats(docs))
    for doc, text in texts:
        covered = np.zeros(len(text), bool)
        for k in range(len(text) - n + 1):
            if seen[text[k : k + n]] > 1:
                covered[k : k + n] = True
        assert got[doc]["kept"] == np.frombuffer(text, np.uint8)[~covered].tobytes()
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_large_groups_of_repeats_are_dealt_out(spark, monkeypatch):
    """Many texts share a passage, each between words of its own; some share more."""
    passage = " ".join(words(50, 30))
    rows = [(k, " ".join([*words(60, 100 + k // 2 if k < 6 else 100 + k), passage, *words(60, 200 + k)]), "x", 0) for k in range(40)]
    texts = spark.createDataFrame(rows, DOCS)
    report = lambda: {k: (r["spans"], bytes(r["kept"])) for k, r in by_id(repeated_spans.remove_repeats(texts)).items()}
    whole, largest = report(), []
    compare = repeated_spans.compare_buckets

    def watched(members, texts):
        largest.append(members.groupBy("lead").count().agg(F.max("count")).first()[0] or 0)
        return compare(members, texts)

    monkeypatch.setattr(repeated_spans, "compare_buckets", watched)
    monkeypatch.setattr(repeated_spans, "BUCKET", 10)
    assert report() == whole and all(spans for spans, _ in whole.values())
    assert largest[0] <= 10


def test_leaks_are_found_with_edits(docs, empty, spark):
    item = words(40, 9)
    edited = [*item[:10], "changed", *item[11:25], *item[26:]]
    rows = [(1, " ".join(words(50, 10) + item + words(50, 11)), "x", 0), (2, " ".join(edited), "x", 0)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = by_id(benchmark_leaks.find_leaks(docs.unionByName(spark.createDataFrame(rows, DOCS)).where("doc_id in (0, 1, 2, 8)"), benchmark))
    assert (found[1]["item_id"], found[1]["start_word"], found[1]["end_word"], found[1]["edits"]) == (7, 50, 90, 0)
    assert found[2]["edits"] == 2 and set(found) == {1, 2}
    assert benchmark_leaks.drop_leaking(empty, benchmark).count() == 0


def search_leaks(texts: list[list[str]], items: dict[int, list[str]]) -> list[tuple[int, ...]]:
    """``(text, item, start, end, edits)`` for texts that are searched together."""
    searcher = benchmark_leaks.Searcher.__new__(benchmark_leaks.Searcher)
    searcher.index = benchmark_leaks.ItemIndex.build([(k, " ".join(item).encode()) for k, item in items.items()])
    return sorted(searcher([" ".join(text).encode() for text in texts]))


def test_leaks_begin_among_words_of_other_items():
    lead, item = words(8, 20), words(20, 21)
    assert (0, 1, 8, 28, 0) in search_leaks([lead + item], {1: item, 2: lead + item[:6] + words(20, 22)})
    assert (0, 1, 8, 28, 0) in search_leaks([lead + item], {1: item, 2: lead + item + words(9, 23)})


def test_leaks_stay_within_their_document():
    item, clean = words(20, 24), words(30, 25)
    assert search_leaks([clean, item[1:] + clean], {1: item}) == [(1, 1, 0, 19, 1)]
    assert search_leaks([clean + item[:10], item[10:] + clean], {1: item}) == []


def test_leaks_with_all_edits_in_one_part():
    item, clean = words(23, 26), words(30, 27)
    edited = [f"changed{k}" if k in (2, 5, 8, 11) else word for k, word in enumerate(item)]
    assert search_leaks([clean + edited + clean], {1: item}) == [(0, 1, 30, 53, 4)]
    short = words(5, 28)
    assert search_leaks([clean + [*short[:2], "changed", *short[3:]] + clean], {1: short}) == [(0, 1, 30, 35, 1)]
    assert search_leaks([short], {1: short}) == [(0, 1, 0, 5, 0)]


def test_quality_counts_and_verdicts(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    judged = by_id(quality_forest.judge_quality(docs, labels))
    assert sorted(k for k, r in judged.items() if r["kept"]) == [5, 6, 7, 8]
    assert judged[9]["n_repeat_words"] == 600 and judged[0]["n_words"] == 0
    good = [(k, " ".join(words(80 + k, k)), "x", 0) for k in range(200)]
    bad = [(k, " ".join(f"{w}%%%" for w in words(80, k)), "x", 0) for k in range(200, 240)]
    marks = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 240, 2)], "doc_id bigint, quality int")
    kept = {r["doc_id"] for r in quality_forest.keep_good(spark.createDataFrame(good + bad, DOCS), marks).collect()}
    assert len(kept & set(range(200))) >= 196 and not kept & set(range(200, 240))
    assert quality_forest.judge_quality(empty, labels).count() == 0


def test_most_frequent_word_is_counted_in_full():
    text = ["other" if k % 8 == 0 else "often" if k % 8 < 3 else f"w{k}" for k in range(64)]
    assert quality_forest.count_text(" ".join(text).encode())[quality_forest.COUNTS.index("n_top_word")] == 16


def test_class_model_counts_and_adds_up(docs, empty):
    scored = class_model.score_documents(docs)
    rows = scored.collect()
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), ""]
    training = [t for r in docs.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 5 != 1 for t in tokens(r["text"])]
    known = set(training)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in known for t in own), len(training))
        assert r["score"] < 0
    assert class_model.score_documents(empty).count() == 0


def test_class_model_finds_classes_of_less_frequent_words(spark):
    # Four made-up kinds of words take turns; the names tell nothing, and most words aren't among the most frequent.
    rng = np.random.default_rng(5)
    names = [f"{k:x}" for k in rng.permutation(1 << 16)[:4000]]
    share = 1 / (np.arange(1000) + 5)
    drawn = rng.choice(1000, (1000, 200), p=share / share.sum())
    rows = [(k, " ".join(names[4 * w + at % 4] for at, w in enumerate(words))) for k, words in enumerate(drawn)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    held_out = [r for r in class_model.score_documents(docs).collect() if r["held_out"]]
    score, base = (sum(r[c] for r in held_out) / sum(r["n_tokens"] for r in held_out) for c in ("score", "base_score"))
    # Knowing whose turn it is makes a word four times as likely.
    assert 10 ** (base - score) < 0.4


def test_archives_round_trip(spark, scratch):
    warc.register(spark)
    pages = spark.createDataFrame(
        [(3, "http://a/\n", "é<p>"), (1, None, "é<p>"), (2, "http://b", None), (4, "http://c", "x" * 100_000), (None, "http://d", "y")],
        "page_id bigint, url string, html string",
    )
    warc.archive_records(pages).write.format("warc").mode("append").save(f"{scratch}/archive")
    back = spark.read.format("warc").load(f"{scratch}/archive")
    got = by_id(back.where("record_type = 'response'"), "page_id")
    assert {k: bytes(r["payload"]).decode() for k, r in got.items()} == {1: "é<p>", 2: "", 4: "x" * 100_000, None: "y"}
    again = back.where("record_type = 'revisit'").collect()
    assert [(r["page_id"], r["refers_to"], r["payload_bytes"]) for r in again] == [(3, 1, 5)]


@pytest.mark.parametrize("n", [5, 20, 47, 48, 100, 400])
def test_edited_items_are_found(n):
    """Items with a fifth of their words changed, dropped or added, inside other text."""
    rng = random.Random(n)
    items = [[f"i{rng.randrange(3_000)}" for _ in range(n)] for _ in range(40)]
    index = benchmark_leaks.ItemIndex.build([(k, " ".join(item).encode()) for k, item in enumerate(items)])
    found = 0
    for k, item in enumerate(items):
        new = list(item)
        for _ in range(n // 5):
            at = rng.randrange(len(new))
            new[at : at + 1] = rng.choice([["other"], [], [new[at], "more"]])
        text = [*words(200, k), *new, *words(200, k + 1_000)]
        hits = index.search(np.array(benchmark_leaks.word_codes(" ".join(text).encode()), np.uint64))
        found += any(item == k and start < 200 + len(new) and end > 200 for start, end, item, _ in hits)
        assert {hit[2] for hit in hits} <= {k}
    assert found >= 0.95 * len(items)


def test_archive_without_pages(spark, scratch):
    warc.register(spark)
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.archive_records(pages).write.format("warc").mode("append").save(f"{scratch}/none")
    assert spark.read.format("warc").load(f"{scratch}/none").count() == 0


def test_archives_keep_every_payload_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (5, "u", "a"), (5, "u", "b")], "page_id bigint, url string, html string")
    records = warc.archive_records(pages).select("record_type", "page_id", "refers_to", F.col("payload").cast("string")).collect()
    assert sorted(map(tuple, records)) == [("response", 1, None, "a"), ("response", 5, None, "b"), ("revisit", 5, 1, None)]


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(docs, empty, scratch, bits):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_planes.write_tokens(docs, f"{scratch}/tokens", path, bits=bits)
    tokenizer, at = Tokenizer.from_file(path), 0
    rows = sorted(token_planes.read_tokens(files).collect(), key=lambda r: r["start"])
    for r, doc in zip(rows, docs.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, token_planes.END_ID]
        assert (r["doc_id"], r["start"]) == (doc["doc_id"], at)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        at += len(ids)
    name = files.first()["path"]
    assert token_planes.TokenFile(name).read(5, 9).tolist() == np.concatenate([np.frombuffer(r["ids"], "<u4") for r in rows])[5:9].tolist()


def test_sequences_hold_every_token_once(docs, empty):
    path = sequence_packing.word_tokenizer()
    packed = sequence_packing.packed_sequences(docs, path, capacity=256).collect()
    pieces = sequence_packing.cut_documents(docs, path, capacity=256).collect()
    assert all(len(r["ids"]) == r["n_tokens"] <= 256 for r in packed)
    assert sum(r["n_tokens"] for r in packed) == sum(p["length"] for p in pieces)
    assert len(packed) <= -(-sum(p["length"] for p in pieces) // 256) + 1
    assert sequence_packing.packed_sequences(empty, path).count() == 0


def test_crossover_keeps_a_packing():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 500)
    parents = []
    for _ in range(2):
        bins = np.zeros(500, np.int64)
        sequence_packing.best_fit(lengths, rng.permutation(500), [], bins, 128)
        parents.append(bins)
    child = sequence_packing.crossover(lengths, *parents, 128, rng)
    assert (child >= 0).all() and np.bincount(child, lengths).max() <= 128


# Made-up texts with spaces, marks and letters that tokenizers treat in their own ways.
ODD_TEXTS = [
    "", " ", "\n", "a  b", "a   b c ", " a", "a \nb", "a\t b", "x\n\ny z.\nQ! \u00e9", "a.b. c!! d.\n\ne f.\n g",
    "\u0130stanbul \u1e9ex \u0391\u03a3 \u03a3\u0391", "a's it's. it'S we'll, <|endoftext|>.\nab", "A\u030angstr\u00f6m \u212b",
    "a\x1cb \x1c c\r\nd", "a \u0301b c.\u0301 d.\n\u0301e", "Then.### and,&&& \u01c5 \u0133 \u017fs",
]


@pytest.mark.parametrize("name, keep_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_equals_whole_text_encoding(name, keep_space):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, ours = Tokenizer.from_file(path), WordEncoder(path, keep_space, limit=3)
    for text in [*ODD_TEXTS, *("Some words, " + t for t in ODD_TEXTS)] * 2:
        ids = np.frombuffer(ours.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_word_of_letters_is_remembered_once():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), True)
    encoder.encode("one two three, four")
    assert set(encoder.known) == {"two", "three,", "four"}
    assert set(encoder.parts) == {" three", ","}
