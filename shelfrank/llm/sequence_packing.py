"""Pack token sequences of documents into as few training sequences as possible.

A grouping genetic algorithm: a solution is a set of bins, and crossover takes
whole well-filled bins of one parent into the other, removes the bins there
that now hold a document twice, and places the displaced documents anew by
best fit.

Documents are dealt into shards of bounded size at random, so all shards hold
the same mix of lengths and waste at most about one bin each.  Each shard is
worked on by several islands, solutions evolving apart from each other; after
every epoch an island's best solution moves on to the next island.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.common import map_batches, read_table, texts_of, word_encoder, written

CAPACITY = 4096
END_ID = 1
ISLANDS = 3
EPOCHS = 2
POPULATION = 4
CROSSOVERS = 8
# A shard holds about so many full bins, and about so many pieces at most.
SHARD_BINS = 2_000
SHARD_PIECES = 40_000


def best_fit(lengths: np.ndarray, order: np.ndarray, free: list[int], bins: np.ndarray, capacity: int) -> None:
    """Put the pieces in ``order`` each into the fullest bin with room; extends ``free``, fills in ``bins``."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has r tokens left
    for b, room in enumerate(free):
        by_room[room].append(b)
        rooms |= 1 << room
    for piece, need in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            b, room = len(free), capacity
            free.append(capacity)
        room -= need
        free[b] = room
        by_room[room].append(b)
        rooms |= 1 << room
        bins[piece] = b


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller full ones."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill), float((fill**2).mean())


def crossover(lengths: np.ndarray, into: np.ndarray, giver: np.ndarray, capacity: int, rng) -> np.ndarray:
    """``into`` with some well-filled bins of ``giver``; no piece is lost or doubled."""
    fill = np.bincount(giver, lengths)
    well = np.flatnonzero(fill >= np.median(fill))
    chosen = np.zeros(len(fill), bool)
    chosen[rng.choice(well, max(1, len(well) // 8), replace=False)] = True
    moved = chosen[giver]
    hit = np.zeros(into.max() + 1, bool)
    hit[into[moved]] = True
    stays = ~hit[into] & ~moved
    displaced = np.flatnonzero(~stays & ~moved)
    child = np.full(len(into), -1)
    _, child[stays] = np.unique(into[stays], return_inverse=True)
    first = child.max() + 1
    _, new = np.unique(giver[moved], return_inverse=True)
    child[moved] = first + new
    used = np.bincount(child[child >= 0], lengths[child >= 0]).astype(int)
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], (capacity - used).tolist(), child, capacity)
    return child


def evolve(lengths: np.ndarray, solutions: list[np.ndarray], seed: int, capacity: int) -> list[np.ndarray]:
    """One epoch of an island; the best solution comes first.  Stops where no packing can be better."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    ranked = lambda: solutions.sort(key=lambda s: fitness(lengths, s, capacity), reverse=True)
    solutions = list(solutions)
    while len(solutions) < POPULATION and not (solutions and solutions[0].max() + 1 <= least):
        # The first is plain best fit decreasing, the others blur its order.
        blur = rng.uniform(1, 1 + 0.1 * bool(solutions or seed % ISLANDS), len(lengths))
        bins = np.zeros(len(lengths), np.int64)
        best_fit(lengths, np.argsort(-lengths * blur, kind="stable"), [], bins, capacity)
        solutions.append(bins)
        ranked()
    for _ in range(CROSSOVERS):
        ranked()
        if solutions[0].max() + 1 <= least:
            break
        a, b = rng.choice(len(solutions), 2, replace=False)
        solutions.append(crossover(lengths, solutions[a], solutions[b], capacity, rng))
        ranked()
        solutions.pop()
    return solutions


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``(item, sequence_id, offset)`` for the rows of ``pieces (item, length)``.

    ``item`` is unique, lengths are between 1 and ``capacity``.  Lies every
    sequence's pieces end to end from offset 0.  No rows give no rows.
    """
    size = pieces.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), F.max("length")).first()
    if size[2] and size[2] > capacity:
        raise ValueError(f"a piece of {size[2]} tokens is longer than a sequence of {capacity}")
    n_shards = max(1, size[1] // (SHARD_BINS * capacity), -(-size[0] // SHARD_PIECES))
    shards = pieces.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_shards)).alias("shard")).agg(
        F.sort_array(F.collect_list(F.struct("item", F.col("length").cast("int").alias("length")))).alias("pieces")
    )
    shape = "shard bigint, island int, pieces array<struct<item:bigint,length:int>>, solutions array<binary>"
    islands = shards.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "pieces",
        F.array().cast("array<binary>").alias("solutions"),
    ).repartition(F.col("shard"), F.col("island"))
    for epoch in range(EPOCHS):

        def scan(batch, epoch=epoch) -> dict:
            done = []
            for shard, island, lengths, solutions in zip(
                batch.column("shard").to_pylist(), batch.column("island").to_pylist(),
                map(_lengths, batch.column("pieces")), batch.column("solutions").to_pylist(),
            ):
                known = [np.frombuffer(s, "<i4").astype(np.int64) for s in solutions]
                seed = (epoch * 1_000_003 + shard) * ISLANDS + island
                done.append([s.astype("<i4").tobytes() for s in evolve(lengths, known, seed, capacity)])
            return {c: batch.column(c) for c in ("shard", "island", "pieces")} | {"solutions": done}

        islands = written(map_batches(islands, shape, scan), "packing-islands")
        # A shard has ISLANDS rows, so this window is small.
        ring = Window.partitionBy("shard").orderBy("island")
        elite = F.col("solutions")[0]
        came = F.coalesce(F.lag(elite).over(ring), F.last(elite).over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        if epoch < EPOCHS - 1:
            islands = islands.withColumn("came", came).select(
                "shard", "island", "pieces", F.concat(F.array("came"), F.slice("solutions", 1, POPULATION - 1)).alias("solutions")
            )
    # The best solution of all islands: fewest bins, then the first island.
    def place(batch) -> dict:
        out: dict = {"item": [], "sequence_id": [], "offset": []}
        for shard, pieces_, solutions in zip(batch.column("shard").to_pylist(), batch.column("pieces"), batch.column("solutions").to_pylist()):
            bins, lengths = np.frombuffer(solutions[0], "<i4").astype(np.int64), _lengths(pieces_)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            first = np.concatenate([[True], np.diff(bins[order]) > 0])
            out["item"].append(pieces_.values.field("item").to_numpy()[order])
            out["sequence_id"].append((shard << 32) + bins[order])
            out["offset"].append(before - np.maximum.accumulate(np.where(first, before, 0)))
        return {k: np.concatenate(v) if v else [] for k, v in out.items()}

    def count(batch) -> dict:
        bins = [max(np.frombuffer(s[0], "<i4"), default=-1) for s in batch.column("solutions").to_pylist()]
        return {"shard": batch.column("shard"), "island": batch.column("island"), "n_bins": bins}

    counted = map_batches(islands.select("shard", "island", "solutions"), "shard bigint, island int, n_bins bigint", count)
    best = counted.groupBy("shard").agg(F.min(F.struct("n_bins", "island"))["island"].alias("island"))
    return map_batches(islands.join(best, ["shard", "island"]), "item bigint, sequence_id bigint, offset bigint", place)


def _lengths(pieces) -> np.ndarray:
    return pieces.values.field("length").to_numpy().astype(np.int64)


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY, with_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text, add ``end_id`` and cut what is longer than ``capacity``.

    Returns ``item, doc_id, piece, start, length, ids_crc32`` and, if wanted,
    ``ids`` (little-endian unsigned 32-bit integers).  A null text is empty and
    has the end id alone; repeated rows are packed as often as they occur.
    """

    def scan(batch) -> dict:
        encoder = word_encoder(tokenizer, keep_space=False)
        end, rows = np.array([end_id], "<u4").tobytes(), []
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            ids = encoder.encode(text) + end
            for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
        names = ("doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []))
        return dict(zip(names, zip(*rows)))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    pieces = map_batches(texts_of(docs, id_col, text_col), schema, scan)
    return written(pieces.withColumn("item", F.monotonically_increasing_id()), "token-pieces")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """The training sequences: ``sequence_id, n_tokens, ids, doc_ids``, documents in the order they lie there."""
    pieces = cut_documents(docs, tokenizer, end_id, capacity, with_ids=True)
    placed = pieces.join(pack(pieces.select("item", "length"), capacity), "item")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    as_numbers = lambda batch: {c: batch.column(c) for c in ("sequence_id", "n_tokens", "doc_ids")} | {
        "ids": [np.frombuffer(b"".join(ids), "<u4").astype(np.int32) for ids in batch.column("ids").to_pylist()]
    }
    grouped = placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens", F.col("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
    return map_batches(grouped, "sequence_id bigint, n_tokens bigint, ids array<int>, doc_ids array<bigint>", as_numbers)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    placed = pieces.join(pack(pieces.select("item", "length")), "item")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
