"""Alignment of two tokenizers against whole texts encoded and compared token by token."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrank.llm import token_alignment
from shelfrank.llm.common import WordEncoder

TEXTS = [
    None, "", " ", "\n", "one two", "one two", "  two  spaces  ", "<s> </s> <unk> <|endoftext|>", "a▁b", "Don't, won't.\nNext–line…",
    "日本語 テキスト 😀😀", "tab\tand\x0b  x", "<0x0A>", "x" * 5_000, "the end the end " * 900, "0123 45.6%",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plainly(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """Ids of both, groups and links of a text, or ``None``."""
    if not text:
        return None
    letters = {chr(WordEncoder.BYTE_LETTERS.get(k, k)): k for k in range(256)}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [bytes(letters[c] for c in a.id_to_token(k)) for k in a_ids]
    b_parts = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return None
    a_ends, b_ends = (np.cumsum([len(p) for p in parts]).tolist() for parts in (a_parts, b_parts))
    groups, links, i, j = [], [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append(",".join(map(str, a_ids[i:x])) + "|" + ",".join(map(str, b_ids[j:y])))
        links.append((a_ids[x - 1], b_ids[y - 1]))
        i, j = x, y
    return len(a_ids), len(b_ids), ";".join(groups), links


def test_equals_whole_texts(spark, files):
    rng = random.Random(4)
    marks = [" ", " ", " ", ".", ",", "\n", "  ", "é", "ß", "'s", "▁" if rng.random() < 0.1 else "-"]
    texts = TEXTS + ["".join(rng.choice(["the", "token", "Zahl", "año", "X9"]) + rng.choice(marks) for _ in range(80)) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(None, "one two", 1)], "doc_id int, text string, block int")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = {k: plainly(t, a, b) for k, t in [*enumerate(texts), (None, "one two")]}
    counts = Counter(link for found in plain.values() if found for link in found[3])
    best = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_documents(docs, *files).collect()}
    groups = {r["doc_id"]: r["groups"] for r in token_alignment.token_groups(docs, *files).collect()}
    assert got.keys() == plain.keys()
    for doc, found in plain.items():
        if found is None:
            assert got[doc] == (0,) * 6 + ("",) and groups[doc] == ""
            continue
        n_a, n_b, text, links = found
        sums = sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links)
        assert got[doc] == (n_a, n_b, len(links), len(links), *sums, sha256(text.encode()).hexdigest())
        assert groups[doc] == text
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0


def test_bitmaps_count_documents_and_links(spark, files):
    docs = spark.createDataFrame([(k, "one " * (k % 6)) for k in range(40)], "doc_id int, text string")
    _, postings = token_alignment.build_index(docs, *files)
    found = {(r["n_docs"], r["n_links"]) for r in token_alignment.pair_counts(postings).collect()}
    expected = [k % 6 for k in range(40) if k % 6]
    assert (len(expected), sum(expected)) in found


def test_bitmaps_come_back():
    """Pairs that all documents have, that one has, and that occur very often in one."""
    rng = np.random.default_rng(2)
    pairs, slots = np.concatenate([np.full(500, 7), rng.integers(8, 60, 3_000), np.full(900, 3)]), np.concatenate([np.arange(500), rng.integers(0, 500, 3_000), np.full(900, 77)])
    out, back = token_alignment.bitmaps(pairs, slots, 500), Counter()
    for pair, plane, n_docs, docs in zip(*(out[c] for c in ("pair", "plane", "n_docs", "docs"))):
        found = token_alignment.members(docs, n_docs)
        assert len(found) == n_docs
        back.update({(int(pair), int(slot)): 1 << max(0, plane - 1) for slot in found})
    assert back == Counter(zip(pairs.tolist(), slots.tolist()))
