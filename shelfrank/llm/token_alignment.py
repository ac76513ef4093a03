"""Which tokens of two tokenizers go together, from inverted bitmaps of their pairs.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and the tokens between two such places form a group.

Links are indexed the way a search engine indexes words.  Documents are dealt
into blocks; in each block a pair of token ids has a compressed bitmap of the
documents that link it, and further bitmaps (planes) with the binary digits of
how much more often than once they do.  The OR of a pair's bitmaps over all
blocks, popcounted, is its number of documents; the planes weigh in for its
number of links.  Going back through the same postings, every document gets
the scores of its pairs without looking at its text again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.common import BATCH_BYTES, WordEncoder, arrow_schema, map_batches, read_table, texts_of, to_batch, written
from shelfrank.operators.skew import salted_join

# Documents in a block; their numbers take two bytes.
BLOCK = 1 << 14
# Postings of one pair that a join task should get at most.
POSTINGS_PER_TASK = 100_000


# A word as both tokenizers cut it: the number of tokens of each, its groups as
# text with a semicolon before each, and its linked pairs as 64-bit integers.
Word = tuple[int, int, str, bytes]


class Aligner:
    """Aligns texts word by word, remembering words; both tokenizers begin a new token at a lone space.

    A word that one of them can't give back byte by byte is remembered as
    ``None``, and so is every text that has it.
    """

    CUT = re.compile(r"(?<=\S) (?=\S)")
    LIMIT = 3_000_000  # characters of words remembered
    AT_ONCE = 500_000  # characters of texts cut at once

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a = WordEncoder(byte_level, keep_space=True)
        # The strings of special tokens are plain text here.
        self.a.tokenizer.encode_special_tokens = True
        # Vocabularies of this kind write each byte as one letter.
        letters = self.a.tokenizer.get_vocab()
        self.a_sizes = np.zeros(max(letters.values()) + 1, np.int64)
        self.a_sizes[list(letters.values())] = [len(token) for token in letters]
        self.a_texts = np.array([f"{mark}{k}" for mark in ",;" for k in range(len(self.a_sizes))], object).reshape(2, -1)
        self.b = SentencePieceProcessor(model_file=pieces)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        self.b_texts = np.array([f"{mark}{k}" for mark in ",|" for k in range(len(names))], object).reshape(2, -1)
        self.known: dict[str, Word | None] = {}
        self.held = 0

    def learn(self, words: list[str]) -> None:
        """Cut new words with both tokenizers and align them all at once."""
        plain, b_ids = [f" {word}".encode() for word in words], self.b.encode(words, num_threads=1)
        back = [b"".join([self.b_bytes[k] for k in ids]) for ids in b_ids]
        same = [k for k, (one, other) in enumerate(zip(plain, back)) if one == other]
        self.known.update(dict.fromkeys(words))
        self.held += sum(map(len, words))
        if not same:
            return
        a_ids = [self.a.encode_word(words[k]) for k in same]
        a, n_a = np.frombuffer(b"".join(a_ids), "<u4").astype(np.int64), np.array([len(ids) // 4 for ids in a_ids])
        n_b = np.array([len(b_ids[k]) for k in same])
        b = np.fromiter(chain.from_iterable([b_ids[k] for k in same]), np.int64, int(n_b.sum()))
        # All words in a row: tokens that end together have equal sums of bytes.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_closes, b_closes = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        pairs = (a[a_closes] << 32 | b[b_closes]).tobytes()
        a_opens, b_opens = np.append(True, a_closes[:-1]), np.append(True, b_closes[:-1])
        texts = np.concatenate([self.a_texts[a_opens.astype(int), a], self.b_texts[b_opens.astype(int), b]])
        order = np.argsort(np.concatenate([2 * np.cumsum(a_opens), 2 * np.cumsum(b_opens) + 1]), kind="stable")
        texts = texts[order].tolist()
        links = np.add.reduceat(a_closes, np.cumsum(n_a) - n_a, dtype=np.int64)
        text_end = link_end = 0
        for k, x, y, z in zip(same, n_a.tolist(), n_b.tolist(), (8 * links).tolist()):
            text, link = text_end, link_end
            text_end, link_end = text + x + y, link + z
            self.known[words[k]] = x, y, "".join(texts[text:text_end]), pairs[link:link_end]

    def align(self, texts: list[str]) -> Iterator[Word | None]:
        """Each text as one long word; ``None`` if it is empty or a tokenizer doesn't give it back."""
        some, size = [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > self.AT_ONCE:
                yield from self._align(some)
                some, size = [], 0
        yield from self._align(some)

    def _align(self, texts: list[str]) -> Iterator[Word | None]:
        if self.held > self.LIMIT:
            self.known.clear()
            self.a.parts.clear()
            self.held = 0
        cut = [self.CUT.split(text) if text else [] for text in texts]
        self.learn(list({word for words in cut for word in words if word not in self.known}))
        for words in cut:
            found = [self.known[word] for word in words]
            if not found or None in found:
                yield None
            else:
                n_a, n_b, groups, pairs = zip(*found)
                yield sum(n_a), sum(n_b), "".join(groups), b"".join(pairs)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """One for all tasks of a Python worker, so that words are aligned once."""
    return Aligner(byte_level, pieces)


def bitmaps(pairs: np.ndarray, slots: np.ndarray, n_slots: int) -> dict:
    """The postings of a block: for each pair its documents' bitmap (plane 0) and the planes of further links.

    A bitmap is a list of 16-bit numbers where that is shorter than one bit
    for each document.
    """
    keys, often = np.unique(pairs.astype(np.uint64) * np.uint64(n_slots) + slots.astype(np.uint64), return_counts=True)
    pair, slot = np.divmod(keys, np.uint64(max(1, n_slots)))
    out: dict = {"pair": [], "plane": [], "n_docs": [], "docs": []}
    for plane in range(int(often.max(initial=1) - 1).bit_length() + 1):
        here = np.ones(len(keys), bool) if plane == 0 else ((often - 1) >> (plane - 1)) & 1 == 1
        numbers, first = np.unique(pair[here], return_index=True)
        chosen, last = slot[here].astype("<u2"), np.append(first[1:], here.sum())
        listed = chosen.tobytes()
        for number, begin, end in zip(numbers.tolist(), first.tolist(), last.tolist()):
            docs = listed[2 * begin : 2 * end]
            if len(docs) > -(-n_slots // 8):
                bits = np.zeros(n_slots, np.uint8)
                bits[chosen[begin:end]] = 1
                docs = np.packbits(bits).tobytes()
            out["pair"].append(number)
            out["plane"].append(plane)
            out["n_docs"].append(end - begin)
            out["docs"].append(docs)
    return out


def members(docs: bytes, n_docs: int) -> np.ndarray:
    """The documents of a bitmap, by their place in the block."""
    return np.frombuffer(docs, "<u2") if len(docs) == 2 * n_docs else np.flatnonzero(np.unpackbits(np.frombuffer(docs, np.uint8)))


def token_groups(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, groups)``: the groups of each text as ``a1,a2|b1;a3|b2,b3``, ids of both tokenizers in order."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batch) -> dict:
        found = aligner(byte_level, pieces).align(batch.column("text").to_pylist())
        return {id_col: batch.column("id"), "groups": [word[2][1:] if word else "" for word in found]}

    return map_batches(texts_of(docs, id_col, text_col), f"{id_col} {id_type}, groups string", scan)


def build_index(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents ``(block, slot, id, n_a, n_b, n_groups, n_links, groups_sha256)`` and the postings.

    Postings are ``(block, pair, plane, n_docs, docs)``; a pair is the first
    tokenizer's id times 2^32 plus the second's.  Both are written once, from
    one pass over the texts.
    """
    spark = docs.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    id_type = docs.schema[id_col].dataType.simpleString()
    about = f"slot int, id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    schema = f"block bigint, {about}, pair bigint, plane int, n_docs int, docs binary, part string"
    target = arrow_schema(spark, schema)

    def rows(columns: dict, block: int, part: str) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        blank = {f.name: pa.nulls(n, f.type) for f in target}
        return to_batch(blank | columns | {"block": np.full(n, block), "part": [part] * n}, target)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, block = aligner(byte_level, pieces), TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                out: dict = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                linked = []
                for word in words_of.align(batch.column("text").to_pylist()):
                    n_a, n_b, groups, pairs = word or (0, 0, "", b"")
                    linked.append(pairs)
                    out["n_a"].append(n_a)
                    out["n_b"].append(n_b)
                    # Tokens are never empty, so where both end there is one link.
                    out["n_groups"].append(len(pairs) // 8)
                    out["n_links"].append(len(pairs) // 8)
                    out["groups_sha256"].append(sha256(groups[1:].encode()).hexdigest() if groups else "")
                yield rows(out | {"slot": np.arange(batch.num_rows), "id": batch.column("id")}, block, "documents")
                slots = np.repeat(np.arange(batch.num_rows), out["n_links"])
                yield rows(bitmaps(np.frombuffer(b"".join(linked), np.int64), slots, batch.num_rows), block, "postings")
                block += 1

    index = written(texts_of(docs, id_col, text_col).mapInArrow(scan, schema), "token-alignment", ["part"])
    documents = index.where("part = 'documents'").select("block", *(c.split()[0] for c in about.split(", ")))
    return documents, index.where("part = 'postings'").select("block", "pair", "plane", "n_docs", "docs")


def pair_counts(postings: DataFrame) -> DataFrame:
    """``(pair, a, b, n_docs, n_links, n_postings, is_best)`` of all linked pairs.

    ``is_best`` tells whether no other partner of ``b`` has more links; ties
    are all best.  Blocks don't share documents, so the popcount of a pair's
    merged bitmap is the sum of those of its blocks.
    """
    weight = F.expr("IF(plane = 0, 1L, shiftleft(1L, plane - 1))")
    counts = postings.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_docs"))).alias("n_docs"),
        F.sum(F.col("n_docs") * weight).alias("n_links"), F.count(F.lit(1)).alias("n_postings"),
    )
    # A token has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy("b")
    return counts.select(
        "pair", F.shiftright("pair", 32).alias("a"), F.expr("pair & 4294967295L").alias("b"), "n_docs", "n_links", "n_postings"
    ).withColumn("is_best", F.col("n_links") == F.max("n_links").over(partners))


def posted_scores(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """``(block, slot, n_best, count_sum)``: what the pairs of each document add up to, from the postings."""
    hot = counts.select("pair", F.col("n_postings").alias("_n"))
    scored = salted_join(postings, counts.select("pair", "n_links", "is_best"), ["pair"], heavy=hot, rows_per_task=POSTINGS_PER_TASK)
    target = arrow_schema(postings.sparkSession, "block bigint, slot int, n_best bigint, count_sum bigint")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come block by block.
        block, sums = None, np.zeros((2, BLOCK), np.int64)

        def done() -> pa.RecordBatch:
            slots = np.flatnonzero(sums[1])
            columns = {"block": np.full(len(slots), block), "slot": slots, "n_best": sums[0, slots], "count_sum": sums[1, slots]}
            return to_batch(columns, target)

        for batch in batches:
            for at, plane, n_docs, docs, n_links, is_best in zip(*(batch.column(c).to_pylist() for c in columns)):
                if at != block:
                    if block is not None:
                        yield done()
                    block, sums[:] = at, 0
                slots, weight = members(docs, n_docs), 1 << max(0, plane - 1)
                sums[1, slots] += weight * n_links
                if is_best:
                    sums[0, slots] += weight
        if block is not None:
            yield done()

    columns = ["block", "plane", "n_docs", "docs", "n_links", "is_best"]
    n_tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_block = scored.select(columns).repartition(n_tasks, "block").sortWithinPartitions("block")
    return by_block.mapInArrow(scan, "block bigint, slot int, n_best bigint, count_sum bigint")


def align_documents(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the tokens of each text go together, judged by the whole corpus.

    ``n_best`` counts links to the most frequent partner of the second
    tokenizer's token, ``count_sum`` adds up how often each link occurs in the
    corpus.  Null and empty texts, and those that a tokenizer can't give back
    byte by byte, have zeros and no digest.  Repeated rows each have a row and
    count each time; ids may be null or equal.
    """
    documents, postings = build_index(docs, byte_level, pieces, id_col, text_col)
    scores = posted_scores(postings, written(pair_counts(postings), "token-pairs"))
    return documents.join(scores, ["block", "slot"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return align_documents(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
