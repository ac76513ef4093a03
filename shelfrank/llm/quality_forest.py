"""Quality rules: fixed limits first, then an isolation forest on rule statistics.

Every document gets counts that simple quality rules look at: words, symbols,
repeated lines, words in repeated passages, capitals and so on.  Two fixed
limits reject documents outright.  For the others an isolation forest judges
the counts together: trees split the space of the statistics at random, and a
document that few splits set apart from good ones is an anomaly.  The forest
is grown from labelled good documents and its threshold is chosen on labelled
ones, so that hardly any good document is lost.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import bytes_of, filter_batches, map_batches, read_table, text_bytes, written

# At most this many labelled documents, chosen by a hash of their id, fit the forest and its threshold.
MAX_LABELLED = 20_000
TREES = 200
SAMPLE = 256
MAX_DEPTH = 14
# Share of labelled good documents that the threshold may reject.
MAX_GOOD_REJECTED = 0.002

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_punctuation", "n_top_word",
)
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

_is = lambda chars: np.isin(np.arange(256), list(chars))
_CLASSES = {
    "space": _is(SPACES),
    "n_symbols": _is(SYMBOLS),
    "n_upper": _is(range(65, 91)),
    "n_digits": _is(range(48, 58)),
    "n_punctuation": _is(b"!?.,;:|"),
    "rest": _is(range(0x80, 0xC0)),
}
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of five that the text holds twice or more, the first included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * _MIX + codes[k : k + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: bytes) -> tuple[int, ...]:
    """``COUNTS`` of one UTF-8 text; words are cut at ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = {name: int(by_byte[chars].sum()) for name, chars in _CLASSES.items()}
    top = max(Counter(words).values(), default=0)
    return (
        len(words), len(text) - n["rest"] - n["space"], n["n_symbols"], len(lines) - len(set(lines)),
        repeated_words(words), len(lines), n["n_upper"], n["n_digits"], n["n_punctuation"], top,
    )


def count_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``COUNTS`` of every whole text, one row a document; a null text has no words."""

    def scan(batch) -> dict:
        rows = [count_text(text) for text in batch.column("text").to_pylist()]
        return {id_col: batch.column("id")} | {name: [r[i] for r in rows] for i, name in enumerate(COUNTS)}

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = ", ".join([f"`{id_col}` {id_type}", *(f"{name} bigint" for name in COUNTS)])
    return map_batches(bytes_of(docs, id_col, text_col), schema, scan)


def base_failed():
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics that don't depend on a text's length, one row a document."""
    c = {name: np.asarray(counts[name], np.float64) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.minimum(c["n_symbols"] / words, 2),
        np.minimum(c["n_upper"] / words, 2),
        np.minimum(c["n_punctuation"] / words, 2),
        c["n_digits"] / chars,
        np.minimum(chars / words, 20) / 10,
        c["n_repeat_words"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
        np.where(c["n_words"] >= 50, c["n_top_word"] / words, 0),
    ])


@dataclass
class Forest:
    """Trees as arrays, node by node: ``left`` is negative at a leaf, whose path length is ``value``."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    threshold: float = 0.0

    @classmethod
    def grow(cls, good: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7) -> Forest:
        """Split the box from ``low`` to ``high`` at random; ``good`` rows decide where splits go on."""
        rng = np.random.default_rng(seed)
        shape = (TREES, 4 * SAMPLE * 2)
        feature, value, left = np.zeros(shape, np.int64), np.zeros(shape), np.full(shape, -1)
        for t in range(TREES):
            rows = good[rng.choice(len(good), min(SAMPLE, len(good)), replace=False)]
            free, todo = 1, [(0, rows, low.copy(), high.copy(), 0)]
            while todo:
                node, rows, lo, hi, depth = todo.pop()
                wide = np.flatnonzero(hi > lo)
                if len(rows) <= 1 or depth >= MAX_DEPTH or not len(wide) or free + 2 > shape[1]:
                    value[t, node] = depth + expected_path(len(rows))
                    continue
                f = rng.choice(wide)
                cut = rng.uniform(lo[f], hi[f])
                feature[t, node], value[t, node], left[t, node] = f, cut, free
                below = rows[:, f] < cut
                lo_right, hi_left = lo.copy(), hi.copy()
                lo_right[f] = hi_left[f] = cut
                todo += [(free, rows[below], lo, hi_left, depth + 1), (free + 1, rows[~below], lo_right, hi, depth + 1)]
                free += 2
        return cls(feature, value, left)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1; short paths score high."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value, left in zip(self.feature, self.value, self.left):
            node = np.zeros(len(x), np.int64)
            for _ in range(MAX_DEPTH):
                inner = left[node] >= 0
                if not inner.any():
                    break
                node = np.where(inner, left[node] + (x[rows, feature[node]] >= value[node]), node)
            total += value[node]
        return 2.0 ** (-total / len(self.left) / expected_path(SAMPLE))


def expected_path(n: int) -> float:
    """Mean depth at which a random search tree of ``n`` rows sets one apart."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def fit_forest(counts: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> Forest | None:
    """Grow a forest on at most ``MAX_LABELLED`` labelled documents and choose its threshold.

    The threshold rejects at most ``MAX_GOOD_REJECTED`` of the labelled good
    documents and, within that, sets the most bad ones apart.  None without
    enough labelled good documents.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy(id_col).agg(F.min("quality").alias("_quality"))
    # Only a share of many labels is looked at, so that what tasks send to the driver has a bound, too.
    share = min(1.0, 2 * MAX_LABELLED / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = (
        counts.where(~base_failed()).join(marks, id_col)
        .orderBy(F.xxhash64(id_col, F.lit(1)), id_col).limit(MAX_LABELLED)
        .select(*COUNTS, "_quality").toPandas()
    )
    x, good = features(rows), rows["_quality"].to_numpy() > 0
    if good.sum() < 20:
        return None
    fit = np.arange(len(x)) % 2 == 0
    forest = Forest.grow(x[good & fit], x.min(axis=0), x.max(axis=0) + 1e-9)
    scores = forest.score(x)
    ranked = np.sort(scores[good])[::-1]
    limit = float(ranked[int(MAX_GOOD_REJECTED * len(ranked))])
    bad = np.sort(scores[~good & (scores > limit)])
    # Halfway to the bad documents beyond the limit, which leaves both sides some room.
    forest.threshold = (limit + float(np.quantile(bad, 0.02))) / 2 if len(bad) else limit + 0.05
    return forest


def judge(counts: DataFrame, forest: Forest | None, id_col: str = "doc_id") -> DataFrame:
    """Add ``base_failed``, ``anomaly`` and ``kept`` to the counts; without a forest the fixed limits decide."""
    counts = counts.withColumn("base_failed", base_failed())
    if forest is None:
        return counts.withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})

    def scan(batch) -> dict:
        x = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in COUNTS}
        failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
        scores = forest.score(features(x))
        return {name: batch.column(name) for name in batch.schema.names} | {
            "anomaly": scores, "kept": ~failed & (scores <= forest.threshold),
        }

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counts.schema)
    return map_batches(counts, f"{schema}, anomaly double, kept boolean", scan)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, anomaly and verdict of every document.

    Null and empty texts fail the fixed limits.  Repeated rows get the same
    verdict each; labels of unknown documents have no effect.
    """
    counts = written(count_documents(docs, id_col, text_col), "text-counts")
    return judge(counts, fit_forest(counts, labels, id_col), id_col)


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns; texts stay where they are."""
    forest = fit_forest(count_documents(docs, id_col, text_col), labels, id_col)

    def keep(batch) -> np.ndarray:
        rows = np.array([count_text(text) for text in text_bytes(batch.column(text_col))]).reshape(-1, len(COUNTS))
        counts = dict(zip(COUNTS, rows.T))
        good = (counts["n_words"] >= MIN_WORDS) & (100 * counts["n_repeat_words"] <= MAX_REPEATED_PERCENT * counts["n_words"])
        return good if forest is None else good & (forest.score(features(counts)) <= forest.threshold)

    return filter_batches(docs, keep)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts behind it."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "anomaly")
