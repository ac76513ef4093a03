"""Passages of benchmark items in documents, also with small edits.

Items and documents are compared as sequences of words.  A random walk (the
CGK embedding) turns a passage into a sequence three times as long, in which a
few inserted, deleted or changed words alter few places: edit distance becomes
Hamming distance.  Sampled places of it are the keys of a locality-sensitive
hash; repeated draws reach the target recall.  Every window that shares a key
with an item is then compared by exact edit distance.

Windows start at every word after which enough three-word sequences belong to
items of one length, since an item may begin in the middle of words that other
items share.  An edit spoils at most three sequences, so a window within the
allowed distance keeps enough of them; an item of five words can lose all with its
middle word, and is then known by the two words on either side.

Two walks that meet many edits drift apart, so long items are looked for in
pieces.  An item within the allowed distance has a piece that is, too; from
there the comparison goes on to both ends of the item.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import bytes_of, filter_batches, map_batches, read_table, text_bytes

# Edited words allowed for each word of the item: a similarity of 0.8.
MAX_EDITS = 0.2
# Items of fewer words are too short to be told from ordinary text.
MIN_WORDS = 5
# Draws of the walk, places sampled in each, and the chance that all of them miss an item at the allowed distance is under 1 %.
DRAWS = 48
PLACES = 3
# Draws in which a window has to share its key with an item.
MEETINGS = 5
# Items sent to every task at a time; more items are searched for in further passes.
ITEMS_PER_PASS = 20_000

# Items of two pieces or more are looked for piece by piece.
PIECE = 24
# Cells of the edit distance worked on at once.
CELLS = 400_000

# Bytes of text searched in a row.
TEXT_BYTES = 2 << 20

# A triple that occurred so few words before doesn't count again.
NEAR = 8
# Stands for the end of a document; no word has it.
NO_WORD = np.uint64(1 << 32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: bytes) -> list[int]:
    """A number for each word; letters A to Z count as lower case."""
    return list(map(zlib.crc32, text.lower().split()))


def triples(codes: np.ndarray) -> np.ndarray:
    return mix(mix(codes[:-2] * _MIX + codes[1:-1]) + codes[2:])


def sides(codes: np.ndarray, gap: int) -> np.ndarray:
    """For each start, two words and the two that follow after ``gap`` others."""
    pairs = mix(codes[:-1] * _MIX + codes[1:])
    return mix(pairs[: -2 - gap] * _MIX + pairs[2 + gap :])


def fresh(three: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which of the triples at the places ``at`` didn't occur in the ``NEAR`` places before."""
    new = np.ones(len(at), bool)
    for back in range(1, NEAR + 1):
        new &= (at < back) | (three[at] != three[np.maximum(at - back, 0)])
    return new


def crowded(places: np.ndarray, least: int, width: int) -> np.ndarray:
    """All starts, from 0 on, whose next ``width`` positions hold at least ``least`` of the sorted ``places``."""
    first, last = places[: max(0, len(places) - least + 1)], places[least - 1 :]
    # Each place and the one that completes the count allow a range of starts.
    low = np.maximum(last - width + 1, 0)
    low[1:] = np.maximum(low[1:], first[:-1] + 1)
    sizes = np.maximum(first - low + 1, 0)
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """A key for each draw and start: a hash of some places of a random walk over ``width`` words.

    The walk has 3 * width steps.  In each it writes its current word and goes
    on to the next one or stays, as a hash of the draw, the step and the word says.
    Words from ``ends`` on are not looked at.
    """
    places = np.sort(np.random.default_rng(width).integers(0, 3 * width, (DRAWS, PLACES)), axis=1)
    room = np.minimum(width, ends - starts)
    draw = np.arange(1, DRAWS + 1, dtype=np.uint64)[:, None]
    key, at = np.repeat(draw, len(starts), axis=1), np.zeros((DRAWS, len(starts)), np.int64)
    for j in range(3 * width):
        word = np.where(at < room, codes[starts + np.minimum(at, width - 1)], 0)
        for chosen in (places == j).T:
            key[chosen] = mix(key[chosen] * _MIX + word[chosen])
        at += (mix(word + (draw * np.uint64(1009) + np.uint64(j)) * _MIX) & np.uint64(1)).astype(np.int64)
    return key


def edit_distances(items: np.ndarray, sizes: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word edits between each item and the best beginning of its window, and that beginning's length.

    ``items`` is padded on the right; all rows are worked on at once.
    """
    n, m = items.shape[1], windows.shape[1]
    row = np.tile(np.arange(m + 1), (len(items), 1))
    last = row.copy()
    for i in range(n):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (items[:, i : i + 1] != windows))
        # A deletion costs one for each place: a running minimum of value - place.
        new = np.minimum.accumulate(new - np.arange(m + 1), axis=1) + np.arange(m + 1)
        row = new
        last = np.where((sizes == i + 1)[:, None], row, last)
    return last.min(axis=1), last.argmin(axis=1)


def compare(
    padded: np.ndarray, items: list[np.ndarray], starts: np.ndarray, stops: np.ndarray, most: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Edits between each item and the words from its start on (``step`` 1) or back (-1), and how many words it takes up.

    No window reaches the place in ``stops``; ``most`` is how many words longer than its item a match may be.
    """
    sizes = np.array([len(item) for item in items])
    words = np.zeros((len(items), sizes.max()), np.uint64)
    for row, item in enumerate(items):
        words[row, : len(item)] = item
    places = starts[:, None] + step * np.arange(sizes.max() + most)
    inside = places * step < stops[:, None] * step
    return edit_distances(words, sizes, np.where(inside, padded[np.where(inside, places, 0)], NO_WORD))


@dataclass
class ItemIndex:
    """What a task needs to know of the items: their word triples and the keys of their walks.

    ``pieces`` has the item and the first word of each piece.
    """

    ids: list[int]
    codes: list[np.ndarray]
    pieces: list[tuple[int, int]] = field(default_factory=list)
    by_width: dict[int, dict[int, list[int]]] = field(default_factory=dict)
    least: dict[int, int] = field(default_factory=dict)
    span: dict[int, int] = field(default_factory=dict)
    known_by_width: dict[int, np.ndarray] = field(default_factory=dict)
    known: np.ndarray | None = None
    maybe: np.ndarray | None = None

    @classmethod
    def build(cls, items: list[tuple[int, bytes]]) -> ItemIndex:
        index = cls([], [])
        for item, text in items:
            codes = np.array(word_codes(text), np.uint64)
            if len(codes) >= MIN_WORDS:
                index.ids.append(item)
                index.codes.append(codes)
        by_width, parts = defaultdict(list), []
        for k, codes in enumerate(index.codes):
            whole = len(codes) < 2 * PIECE
            for at in [0] if whole else [*range(0, len(codes) - PIECE, PIECE), len(codes) - PIECE]:
                parts.append(codes if whole else codes[at : at + PIECE])
                index.pieces.append((k, at))
                by_width[len(parts[-1]) if len(parts[-1]) < 16 else len(parts[-1]) // 8 * 8].append(len(parts) - 1)
        for width, members in by_width.items():
            sizes = [(len(np.unique(triples(parts[p]))), len(parts[p])) for p in members]
            index.least[width] = max(1, min(different - 3 * int(MAX_EDITS * n) for different, n in sizes))
            index.span[width] = max(n + int(MAX_EDITS * n) for _, n in sizes)
            index.known_by_width[width] = np.unique(np.concatenate([triples(parts[p]) for p in members]))
            joined = np.concatenate([parts[p][:width] for p in members])
            starts = np.arange(len(members)) * width
            found = index.by_width[width] = defaultdict(list)
            for row in keys(joined, starts, starts + width, width).tolist():
                for p, key in zip(members, row):
                    found[key].append(p)
        index.known = np.unique(np.concatenate([*index.known_by_width.values()])) if index.codes else np.zeros(0, np.uint64)
        index.maybe = np.zeros(1 << 22, bool)
        index.maybe[index.known >> np.uint64(42)] = True
        return index

    def search(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(start, end, item, edits)`` in a long row of words; the best window of each occurrence.

        ``NO_WORD`` stands behind every document, and no window goes beyond it.
        """
        if len(codes) < 3 or not self.codes:
            return []
        three = triples(codes)
        hit = self.maybe[three >> np.uint64(42)]
        where = np.flatnonzero(hit)
        hit[where] = np.isin(three[where], self.known)
        # Text that says one thing over and over is no evidence.
        hit[hit] = fresh(three, np.flatnonzero(hit))
        where = np.flatnonzero(hit)
        longest = max(len(c) for c in self.codes)
        padded = np.concatenate([codes, np.zeros(2 * longest + 8, np.uint64)])
        stops = np.append(np.flatnonzero(codes == NO_WORD), len(codes))
        pairs: set[tuple[int, int]] = set()
        for width, found in self.by_width.items():
            own = where[np.isin(three[where], self.known_by_width[width])]
            # What the words just before a start hold as well counts there.
            starts = crowded(own + NEAR, self.least[width], NEAR + self.span[width] - 2)
            if width == 5:
                both = np.concatenate([sides(self.codes[k], 1) for k in range(len(self.codes)) if len(self.codes[k]) == 5])
                starts = np.union1d(starts, np.flatnonzero(np.isin(sides(codes, 0), both)))
                starts = np.union1d(starts, np.flatnonzero(np.isin(sides(codes, 1), both)))
            starts = starts[starts < len(codes)]
            starts = starts[codes[starts] != NO_WORD]
            if not len(starts):
                continue
            for at in range(0, len(starts), 4000):
                part, met = starts[at : at + 4000], Counter()
                for row in keys(padded, part, stops[np.searchsorted(stops, part)], width).tolist():
                    for s, key in zip(part.tolist(), row):
                        if key in found:
                            met.update([(s, p) for p in found[key]])
                pairs.update(pair for pair, n in met.items() if n >= MEETINGS)
        return self._verify(padded, stops, sorted(pairs))

    def _verify(self, padded: np.ndarray, stops: np.ndarray, pairs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
        good: list[tuple[int, int, int, int]] = []
        # Pairs of items of about the same length share a comparison.
        pairs = sorted(pairs, key=lambda pair: len(self.codes[self.pieces[pair[1]][0]]))
        begins, at = np.append(0, stops + 1), 0
        while at < len(pairs):
            part = pairs[at : at + 5000]
            longest = len(self.codes[self.pieces[part[-1][1]][0]])
            part = part[: max(1, CELLS // longest)]
            at += len(part)
            starts, where = np.array([s for s, _ in part]), [self.pieces[p] for _, p in part]
            doc, most = np.searchsorted(stops, starts), int(MAX_EDITS * longest)
            edits, after = compare(padded, [self.codes[k][first:] for k, first in where], starts, stops[doc], most, 1)
            before = np.zeros(len(part), np.int64)
            if any(first for _, first in where):
                more, before = compare(padded, [self.codes[k][:first][::-1] for k, first in where], starts - 1, begins[doc] - 1, most, -1)
                edits = edits + more
            sizes = np.array([len(self.codes[k]) for k, _ in where])
            for row in np.flatnonzero(edits <= MAX_EDITS * sizes).tolist():
                s, k = part[row][0], where[row][0]
                good.append((int(edits[row]), s - int(before[row]), s + int(after[row]), k))
        taken: dict[int, list[tuple[int, int]]] = defaultdict(list)
        out = []
        for edits, s, e, k in sorted(good):
            if all(e <= a or b <= s for a, b in taken[k]):
                taken[k].append((s, e))
                out.append((s, e, self.ids[k], edits))
        return sorted(out)


def item_passes(benchmark: DataFrame) -> list[list[tuple[int, bytes]]]:
    """The items in shares of about ``ITEMS_PER_PASS``; usually there is one."""
    items = benchmark.select(F.col("item_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    n = max(1, -(-items.count() // ITEMS_PER_PASS))
    share = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [[(r[0], bytes(r[1])) for r in items.where(share == k).collect()] for k in range(n)]


class Searcher:
    """Builds the index of some items once in each task's process and looks texts up in it."""

    def __init__(self, spark: SparkSession, items: list[tuple[int, bytes]]):
        self.sent, self.index = spark.sparkContext.broadcast(items), None

    def __call__(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """``(number of the text, item, start word, end word, edits)`` of all passages."""
        if self.index is None:
            self.index = ItemIndex.build(self.sent.value)
        rows, first = [], 0
        while first < len(texts):
            # Some texts at a time, so that their words don't fill the memory.
            codes, firsts, size, following = [], [0], 0, first
            while following < len(texts) and size < TEXT_BYTES:
                codes += [*word_codes(texts[following]), int(NO_WORD)]
                firsts.append(len(codes))
                size += len(texts[following])
                following += 1
            for start, end, item, edits in self.index.search(np.array(codes, np.uint64)):
                doc = int(np.searchsorted(firsts, start, "right")) - 1
                rows.append((first + doc, item, start - firsts[doc], end - firsts[doc], edits))
            first = following
        return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, start_word, end_word, edits)``, one row for each passage found.

    Null, empty and very short texts match nothing; items of equal text are
    all reported.  A repeated document row gives its own rows.
    """
    texts, found = bytes_of(docs, id_col, text_col), None
    names = (id_col, "item_id", "start_word", "end_word", "edits")
    shape = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, item_id bigint, start_word bigint, end_word bigint, edits bigint"
    for items in item_passes(benchmark):

        def scan(batch, search=Searcher(docs.sparkSession, items)) -> dict:
            ids = batch.column("id").to_pylist()
            rows = [(ids[doc], *rest) for doc, *rest in search(batch.column("text").to_pylist())]
            return dict(zip(names, zip(*rows) if rows else ([],) * 5))

        part = map_batches(texts, shape, scan)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no passage of a benchmark item, with all their columns."""
    for items in item_passes(benchmark):

        def keep(batch, search=Searcher(docs.sparkSession, items)) -> np.ndarray:
            clean = np.ones(batch.num_rows, bool)
            clean[[row[0] for row in search(text_bytes(batch.column(text_col)))]] = False
            return clean

        docs = filter_batches(docs, keep)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a benchmark item in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
