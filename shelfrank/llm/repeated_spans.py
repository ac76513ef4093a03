"""Byte strings that occur more than once in a corpus, found by sorting suffixes.

A suffix array of all positions would be hundreds of times as large as the
corpus.  It is enough to sort some suffixes: every string of ``LENGTH`` bytes
holds a position whose next ``LEAD`` bytes have the smallest hash of all
positions in it, and an equal string elsewhere holds the same one.  Only these
anchor suffixes are kept.

They are range-partitioned at sampled splitters and sorted by their leading
bytes (as a hash), then by all bytes around them that can matter.  Neighbours
in that order, also across partition bounds, tell which suffixes begin alike
and which agree all around.  For those that agree only in part, buckets of
suffixes with equal beginnings are sorted once for each place where a string
may start, and equal neighbours there are repeats.  Buckets too large for one task
are dealt out by the hash of every string instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import arrow_schema, bytes_of, map_batches, read_table, to_batch, written

LENGTH = 200
LEAD = 64
# Positions of a string at which a suffix with all its leading bytes inside may start.
REACH = LENGTH - LEAD + 1
# Bytes worked on at once, and suffixes compared in one task.
PORTION = 1 << 20
BUCKET = 50_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0..n-1`` modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, PORTION), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


def running(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` (a minimum or maximum) over every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = least(values[:-step], values[step:])
        have += step
    return values


def anchors(text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the anchor suffixes, the hashes of their leading bytes and of all bytes that matter.

    ``text`` may hold several documents; ``first`` has where each begins, and the end.
    """
    n = len(text)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) + (np.zeros(0, np.uint64),) * 2
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[text] * powers(_BASE, n), dtype=np.uint64)])
    back = powers(_INVERSE, n)
    lead = mix((sums[LEAD:] - sums[:-LEAD]) * back[: n - LEAD + 1])
    smallest = running(lead, REACH, np.minimum)
    # Strings across two documents don't count: nothing equals their smallest hash.
    for end in first[1:-1].tolist():
        smallest[max(0, end - LENGTH + 1) : end] = 0
    edge = np.zeros(REACH - 1, np.uint64)
    at = np.flatnonzero(running(np.concatenate([edge, smallest, edge]), REACH, np.maximum) == lead)
    doc = np.searchsorted(first, at, "right") - 1
    begin, end = np.maximum(first[doc], at - REACH + 1), np.minimum(first[doc + 1], at + LENGTH)
    around = mix((sums[end] - sums[begin]) * back[begin])
    around = mix(around + ((at - begin).astype(np.uint64) << np.uint64(20)) + (end - at).astype(np.uint64))
    return at, lead[at], around


def portions(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in portions of some length: the numbers of the documents, their bytes, and where each begins."""
    held, size = [], 0
    for k, text in enumerate(texts):
        if len(text) < LENGTH:
            continue
        held.append(k)
        size += len(text)
        if size > PORTION // 2:
            yield _joined(texts, held)
            held, size = [], 0
    if held:
        yield _joined(texts, held)


def _joined(texts: list[bytes], held: list[int]):
    first = np.concatenate([[0], np.cumsum([len(texts[k]) for k in held])])
    return np.array(held), np.frombuffer(b"".join([texts[k] for k in held]), np.uint8), first


def find_anchors(texts: DataFrame) -> DataFrame:
    """``(lead, around, key, at)`` of all anchor suffixes of ``texts (key, text)``."""

    def scan(batch) -> Iterator[dict]:
        key = batch.column("key").to_numpy()
        for held, text, first in portions(batch.column("text").to_pylist()):
            at, lead, around = anchors(text, first)
            doc = np.searchsorted(first, at, "right") - 1
            yield {"lead": lead.view(np.int64), "around": around.view(np.int64), "key": key[held[doc]], "at": at - first[doc]}

    return map_batches(texts, "lead bigint, around bigint, key bigint, at int", scan)


MEMBERS = "lead bigint, around bigint, key bigint, at int, same boolean, differs boolean, edge int"


def compare_neighbours(suffixes: DataFrame) -> DataFrame:
    """The suffixes that share their leading bytes with another one.

    ``same``: another one agrees all around.  ``differs``: a neighbour in the
    sorted order begins alike and goes on differently.
    """
    wanted = arrow_schema(suffixes.sparkSession, MEMBERS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held = TaskContext.get().partitionId(), None, None

        def told(c: dict, after, last: bool) -> pa.RecordBatch:
            nonlocal before
            pad = lambda name: np.concatenate([[before[name] if before else 0], c[name], [after[name] if after else 0]])
            lead, around = pad("lead"), pad("around")
            alike, equal = lead[1:] == lead[:-1], around[1:] == around[:-1]
            alike[0] &= before is not None
            alike[-1] &= after is not None
            equal &= alike
            out = c | {"same": equal[1:] | equal[:-1], "differs": (alike & ~equal)[1:] | (alike & ~equal)[:-1]}
            out["edge"] = np.full(len(c["lead"]), -1)
            # The first and the last of a partition have neighbours elsewhere.
            if before is None:
                out["edge"][0] = 2 * part
            if last:
                out["edge"][-1] = 2 * part + 1 if out["edge"][-1] < 0 else -2 - part
            keep = alike[1:] | alike[:-1] | (out["edge"] != -1)
            before = {k: v[-1] for k, v in c.items()}
            return to_batch({k: v[keep] for k, v in out.items()}, wanted)

        for batch in batches:
            if batch.num_rows:
                now = {n: batch.column(n).to_numpy() for n in ("lead", "around", "key", "at")}
                if held is not None:
                    yield told(held, {k: v[0] for k, v in now.items()}, False)
                held = now
        if held is not None:
            yield told(held, None, True)

    n = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = suffixes.repartitionByRange(n, "lead", "around", "key", "at").sortWithinPartitions("lead", "around", "key", "at")
    members = written(placed.mapInArrow(scan, MEMBERS), "shared-suffixes")
    # Two rows for each partition at most: compare the last of one with the first of the next.
    ends = []
    for r in members.where("edge <> -1").collect():
        part = -2 - r["edge"] if r["edge"] < -1 else r["edge"] // 2
        ends += [(part, side, r) for side in ((0, 1) if r["edge"] < -1 else (r["edge"] % 2,))]
    ends.sort(key=lambda e: e[:2])
    fixed: dict = {}
    for (_, side, a), (_, other, b) in zip(ends, ends[1:]):
        if (side, other) == (1, 0) and a["lead"] == b["lead"]:
            for r in (a, b):
                same, differs = fixed.get(r["edge"], (False, False))
                equal = a["around"] == b["around"]
                fixed[r["edge"]] = same or equal, differs or not equal
    inner = members.where("edge = -1").drop("edge")
    rows = [
        (*r[:4], r["same"] or fixed.get(r["edge"], (0, 0))[0], r["differs"] or fixed.get(r["edge"], (0, 0))[1])
        for r in {r["edge"]: r for _, _, r in ends}.values()
    ]
    rows = [(*r[:4], bool(r[4]), bool(r[5])) for r in rows if r[4] or r[5]]
    return inner.unionByName(suffixes.sparkSession.createDataFrame(rows, inner.schema)) if rows else inner


def repeated_starts(context: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each start before the anchor, the rows whose string from there equals another row's.

    Column j of row i is the byte at ``anchor - REACH + 1 + j``; strings have to lie between ``low`` and ``high``.
    """
    columns = np.ascontiguousarray(context.T)
    base, top = np.uint64(_BASE), np.uint64(pow(_BASE, LENGTH - 1, 1 << 64))
    value = np.zeros(len(context), np.uint64)
    for j in range(LENGTH):
        value = value * base + _CODES[columns[j]]
    for s in range(REACH):
        if s:
            value = (value - _CODES[columns[s - 1]] * top) * base + _CODES[columns[s + LENGTH - 1]]
        rows = np.flatnonzero((low <= s) & (s + LENGTH <= high))
        order = rows[np.argsort(value[rows])]
        equal = value[order[1:]] == value[order[:-1]]
        yield s, np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))


def contexts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``(lead, key, at, low, context)``: the bytes around each suffix that a string with it may hold."""
    wanted = members.groupBy("key").agg(F.collect_set(F.struct("at", "lead")).alias("places"))
    # One document stands for all of equal text.
    wanted = texts.groupBy("key").agg(F.min("id").alias("id")).join(wanted, "key")

    def cut(batch) -> dict:
        out: dict = {"lead": [], "key": [], "at": [], "low": [], "context": []}
        for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "places"))):
            for p in places:
                at = p["at"]
                begin = max(0, at - REACH + 1)
                for name, value in zip(out, (p["lead"], key, at, begin - at + REACH - 1, text[begin : at + LENGTH])):
                    out[name].append(value)
        return out

    return map_batches(texts.join(wanted, ["key", "id"]), "lead bigint, key bigint, at int, low int, context binary", cut)


def compare_by_string(contexts: DataFrame) -> DataFrame:
    """``(key, start, end)`` of all strings that occur twice around the same leading bytes; no task needs a whole group."""

    def scan(batch) -> Iterator[dict]:
        for first in range(0, batch.num_rows, 2_000):
            part = batch.slice(first, 2_000)
            lead, key, anchor, low = (part.column(c).to_numpy() for c in ("lead", "key", "at", "low"))
            held = part.column("context").to_pylist()
            sizes, text = np.array([len(c) for c in held]), np.frombuffer(b"".join(held), np.uint8)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[text] * powers(_BASE, len(text)), dtype=np.uint64)])
            n = np.maximum(sizes - LENGTH + 1, 0)
            row = np.repeat(np.arange(len(n)), n)
            step = np.arange(len(row)) - (np.cumsum(n) - n)[row]
            at = (np.cumsum(sizes) - sizes)[row] + step
            code = mix((sums[at + LENGTH] - sums[at]) * powers(_INVERSE, len(text))[at])
            place = low[row] + step
            yield {
                "lead": lead[row], "place": place, "code": code.view(np.int64), "key": key[row],
                "start": anchor[row] - REACH + 1 + place,
            }

    strings = map_batches(contexts, "lead bigint, place int, code bigint, key bigint, start int", scan)
    same = ["lead", "place", "code"]
    twice = strings.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return strings.join(twice, same, "left_semi").select("key", "start", (F.col("start") + LENGTH).alias("end"))


def compare_in_part(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``(key, start, end)`` of the repeats around suffixes that agree with others only in part."""
    members = members.where("differs")
    sizes = members.groupBy("lead").agg(F.count(F.lit(1)).alias("n"))
    large = written(sizes.where(F.col("n") > BUCKET).select("lead"), "large-buckets")
    if large.isEmpty():
        return compare_buckets(members, texts)
    by_string = compare_by_string(contexts_of(members.join(large, "lead", "left_semi"), texts))
    return compare_buckets(members.join(large, "lead", "left_anti"), texts).unionByName(by_string)


def compare_buckets(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The same for suffixes of which each task can hold all with equal beginnings."""
    spans = arrow_schema(texts.sparkSession, "key bigint, start int, end int")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        del batches
        low = table["low"].to_numpy().astype(np.int64)
        width = REACH - 1 + LENGTH
        context, high = np.zeros((len(low), width), np.uint8), np.zeros(len(low), np.int64)
        for i, text in enumerate(table["context"].to_pylist()):
            high[i] = low[i] + len(text)
            context[i, low[i] : high[i]] = np.frombuffer(text, np.uint8)
        key, zero = table["key"].to_numpy(), table["at"].to_numpy() - REACH + 1
        # Starts that follow each other make one span.
        begun = np.full(len(low), -1)
        last = np.full(len(low), -2)
        done: list[tuple[np.ndarray, ...]] = []
        for s, rows in repeated_starts(context, low, high):
            new = rows[last[rows] != s - 1]
            ended = new[begun[new] >= 0]
            done.append((key[ended], zero[ended] + begun[ended], zero[ended] + last[ended] + LENGTH))
            begun[new] = s
            last[rows] = s
        left = np.flatnonzero(begun >= 0)
        done.append((key[left], zero[left] + begun[left], zero[left] + last[left] + LENGTH))
        yield to_batch(dict(zip(spans.names, map(np.concatenate, zip(*done)))), spans)

    n = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), members.count() // BUCKET)
    return contexts_of(members, texts).repartition(n, "lead").mapInArrow(scan, "key bigint, start int, end int")


def find_repeats(texts: DataFrame) -> DataFrame:
    """``(key, spans)`` for ``texts (id, key, text)``: the maximal covered spans of each text with repeats, in order.

    A span may end after the text's end.
    """
    suffixes = written(find_anchors(texts), "suffixes")
    members = compare_neighbours(suffixes)
    whole = members.where("same").select(
        "key", F.greatest(F.col("at") - REACH + 1, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end")
    )
    found = whole.unionByName(compare_in_part(members, texts))

    def merge(batch) -> dict:
        out = []
        for spans in batch.column("spans"):
            start, end = (spans.values.field(k).to_numpy() for k in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
            out.append([{"start": a, "end": b} for a, b in zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist())])
        return {"key": batch.column("key"), "spans": out}

    grouped = found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return map_batches(grouped, "key bigint, spans array<struct<start:int,end:int>>", merge)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: every text without the bytes that lie in a repeated string.

    ``kept`` is what is left of the UTF-8 text, in one piece.  Null and empty
    texts, and those under ``LENGTH`` bytes, have no spans.  A repeated row is a
    copy, so it is removed in full with its original.
    """
    texts = bytes_of(docs, id_col, text_col)
    texts = texts.select(F.coalesce("id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("key"), "text")
    spans = written(find_repeats(texts), "repeated-spans")

    def cut(batch) -> dict:
        out: dict = {id_col: batch.column("id"), "n_bytes": [], "spans": [], "kept": []}
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            found = [{"start": s["start"], "end": min(s["end"], len(text))} for s in found or []]
            ends = [0, *(s["end"] for s in found)]
            starts = [*(s["start"] for s in found), len(text)]
            out["n_bytes"].append(len(text))
            out["spans"].append(found)
            out["kept"].append(b"".join([text[a:b] for a, b in zip(ends, starts)]))
        return out

    shape = f"`{id_col}` bigint, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"
    cleaned = map_batches(texts.join(spans, "key", "left"), shape, cut)
    return cleaned.withColumn(id_col, F.nullif(id_col, F.lit(-(1 << 63))))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
