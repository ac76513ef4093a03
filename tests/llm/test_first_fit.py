"""First-fit packing: its tree against a plain search, and whole texts back from the sequences."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import first_fit


@pytest.mark.parametrize("seed", range(5))
def test_tree_finds_the_first_bin_with_room(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, rng.integers(1, 200))
    rooms, expected = [], np.zeros(len(lengths), int)
    for k in np.argsort(-lengths, kind="stable"):
        expected[k] = next((b for b, room in enumerate(rooms) if room >= lengths[k]), len(rooms))
        if expected[k] == len(rooms):
            rooms.append(100)
        rooms[expected[k]] -= lengths[k]
    assert (first_fit.first_fit_decreasing(lengths, 100) == expected).all()


@pytest.mark.parametrize("lengths", [[], [1], [64], [65], [1000], [63, 63, 63], [33] * 40, [1] * 200, list(range(1, 130))])
def test_groups_have_no_padding(lengths):
    bins = first_fit.pack_group(lengths, 64)
    fill = [sum(length for _, _, length in parts) for parts in bins]
    assert all(n == 64 or n & (n - 1) == 0 for n in fill)
    parts = sorted(part for parts in bins for part in parts)
    for doc, length in enumerate(lengths):
        at = 0
        for _, start, n in (p for p in parts if p[0] == doc):
            assert start == at and n > 0
            at += n
        assert at == length


def test_texts_come_back(spark):
    """Null and empty texts, repeats, null ids, a very long text, and many small groups."""
    texts = [None, "", "one two", "one two", "é\n\tü  x ", "lorem ipsum " * 20_000, *(f"number {k} " * (k % 90) for k in range(300))]
    rows = [(k, text, k) for k, text in enumerate(texts)] + [(2, "one two", 2), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int")
    tokenizer = Tokenizer.from_file(first_fit.byte_tokenizer())
    packed = first_fit.pack_documents(docs, first_fit.byte_tokenizer(), group_tokens=5_000).collect()
    by_doc, by_sequence = {}, {}
    for row in packed:
        by_doc.setdefault(row["doc_id"], []).append(row)
        by_sequence.setdefault(row["sequence_id"], []).append(row)
    for doc, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [first_fit.END_ID]
        parts = sorted(by_doc[doc], key=lambda r: r["start"])
        if doc == 2:
            assert [bytes(r["ids"]) for r in parts].count(np.array(ids, "<u4").tobytes()) <= 2
            assert sum(r["length"] for r in parts) == 2 * len(ids)
            continue
        assert b"".join(bytes(r["ids"]) for r in parts) == np.array(ids, "<u4").tobytes()
        assert {r["doc_tokens"] for r in parts} == {len(ids)}
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r["offset"])
        ends = np.cumsum([r["length"] for r in parts]).tolist()
        assert [r["offset"] for r in parts] == [0, *ends[:-1]]
        assert ends[-1] == first_fit.CAPACITY or ends[-1] & (ends[-1] - 1) == 0
    assert first_fit.pack_documents(docs.limit(0), first_fit.byte_tokenizer()).count() == 0
