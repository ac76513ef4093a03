"""Documents whose word n-grams overlap: a similarity join by a sparse matrix product.

Documents are rows and five-word shingles columns of an incidence matrix; the
product of the matrix with itself counts what two documents share.  Two
documents link when 80 % of all their shingles are common.

The product is worked out in blocks.  Linked documents differ in a bounded
number of columns, which follows from their sizes; so when the columns are
dealt into one block more than that, two linked rows are equal in at least one
block.  Only rows with an equal block are multiplied, block by block again,
and a pair is given up as soon as the columns that are left can't bring its
count up to the bound.

Documents with equal rows are one node.  All nodes with an equal block are
multiplied in the group of the most central one among them; large groups are
cut into blocks of rows, and each two blocks are a task of their own.  Of the
links a task finds, it returns as many as connect the same nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import arrow_schema, bytes_of, divide_by_key, map_batches, read_table, to_batch, written
from shelfrank.llm.graph import components

WIDTH = 5
# Percent of all shingles of two documents that have to be common.
PERCENT = 80
# Blocks compared of each row.  A linked pair at the very bound misses all of
# them with a chance of about one in a million, closer pairs far less often.
BLOCKS = 32
STEP = 1.25
# Columns multiplied between two looks at the bound, and rows in a block.
COLUMNS = 4096
ROWS = 400

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """A 64-bit hash of each word, equal in all processes; forgets its words when there are too many."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a shorter text is one shingle, no words are none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(WIDTH, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = mix(out * _MIX + codes[k : k + len(out)])
    return np.unique(out)


def block_keys(row: np.ndarray) -> np.ndarray:
    """Keys of a row's blocks; linked rows have one in common.

    Sizes are cut into levels by ``STEP``, so that linked rows lie in one level
    or in neighbouring ones; a row has keys for both pairs of levels it is in.
    Short rows are dealt several times anew, since few blocks may all be empty.
    """
    n, out = len(row), []
    level = int(np.log(n) / np.log(STEP) + 1e-9) if n else 0
    for pair in (level - 1, level):
        largest = int(np.ceil(STEP ** (pair + 2)))
        differ = 2 * largest * (100 - PERCENT) // (100 + PERCENT)
        if n < 2 or not differ:
            continue
        blocks = differ + 1
        deals = -(-BLOCKS // blocks)
        if deals == 1:
            # Rows are sorted, so the first blocks are their beginning.
            part = row[: np.searchsorted(row, np.uint64(min((BLOCKS << 64) // blocks, (1 << 64) - 1)))]
            dealt = part[None, :]
        else:
            dealt = mix(row[None, :] + np.arange(deals, dtype=np.uint64)[:, None] * _MIX)
        block = ((dealt >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        block += np.arange(len(dealt), dtype=np.uint64)[:, None] * np.uint64(blocks)
        block, values = block.ravel(), mix(dealt.ravel() + _MIX)
        if not len(block):
            continue
        order = np.argsort(block, kind="stable")
        block = block[order]
        first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        sums = np.add.reduceat(values[order], first)
        out.append(mix(mix(sums + block[first]) + np.uint64(pair + 2)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def every_key(row: np.ndarray) -> np.ndarray:
    """Keys of which linked rows have one in common for certain: their first columns, as many as may differ and one."""
    return mix(row[: len(row) * (100 - PERCENT) // 100 + 1])


def multiply(rows: list[np.ndarray], n_left: int) -> np.ndarray:
    """Which of the first ``n_left`` rows link with which of the others; with all rows, if that is all of them.

    Counts common columns, some columns at a time.  A row is given up once the
    columns that are left can't bring any of its counts up to the bound.
    """
    size = np.array([len(r) for r in rows])
    right = slice(0 if n_left == len(rows) else n_left, None)
    need = -(-PERCENT * (size[:n_left, None] + size[None, right]) // (100 + PERCENT))
    _, column, often = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), size)
    common = often[column] > 1
    # Columns of one row alone add nothing.
    number = np.cumsum(often > 1) - 1
    column, row = number[column[common]], row[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    count = np.zeros(need.shape, np.float32)
    left = np.bincount(row, minlength=len(rows))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        begin, end = np.searchsorted(column, (at, at + COLUMNS))
        block = np.zeros((len(rows), COLUMNS), np.float32)
        block[row[begin:end], column[begin:end] - at] = 1
        alive = (count + np.minimum(left[:n_left, None], left[None, right]) >= need).any(axis=1)
        if not alive.any():
            break
        count[alive] += block[:n_left][alive] @ block[right].T
        left -= np.bincount(row[begin:end], minlength=len(rows))
    return count >= need


def connect(links: np.ndarray, n_left: int, n: int) -> list[tuple[int, int]]:
    """Pairs of rows that connect the same rows as all ``links`` do."""
    full = np.zeros((n, n), bool)
    full[:n_left, (0 if n_left == n else n_left) :] = links
    full |= full.T
    new, pairs = np.ones(n, bool), []
    for root in range(n):
        if not new[root]:
            continue
        reached = np.zeros(n, bool)
        reached[root] = True
        front = reached
        while front.any():
            front = full[front].any(axis=0) & ~reached
            reached |= front
        new &= ~reached
        reached[root] = False
        pairs += [(root, other) for other in np.flatnonzero(reached).tolist()]
    return pairs


def text_hash(text_col: str = "text") -> Column:
    """Tells the texts of documents with one id apart; null ones are empty."""
    return F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"))


def describe(docs: DataFrame, id_col: str, text_col: str, exact: bool = False) -> DataFrame:
    """``(id, hash, n_shingles, node, keys)``; ``node`` is equal for equal rows and null for documents without words."""
    keys_of = every_key if exact else block_keys

    def scan(batch) -> dict:
        out: dict = {"id": batch.column("id"), "hash": batch.column("hash"), "n_shingles": [], "node": [], "keys": []}
        for text in batch.column("text").to_pylist():
            row = shingles(text)
            out["n_shingles"].append(len(row))
            out["node"].append(xxhash.xxh3_64_intdigest(row.tobytes()) - (1 << 63) if len(row) else None)
            out["keys"].append(keys_of(row).view(np.int64))
        return out

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = bytes_of(docs, id_col, text_col).withColumn("hash", F.xxhash64("text"))
    return map_batches(texts, f"id {id_type}, hash bigint, n_shingles bigint, node bigint, keys array<bigint>", scan)


def rows_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(node, row)`` for the documents whose ids are in ``wanted``.

    A bitmap of fixed size goes to every task and keeps most other documents
    from being worked on; some of them pass, which does no harm.
    """
    bits = min(1 << 27, max(1 << 16, 1 << (8 * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    words = wanted.select(F.floor(place / 64).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {bits}) % 64 as int))").alias("bit"))
    bitmap = np.zeros(bits // 64, np.int64)
    for at, bit in words.groupBy("at").agg(F.bit_or("bit")).toLocalIterator():
        bitmap[at] = bit
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def scan(batch) -> dict:
        where = batch.column("place").to_numpy()
        chosen = np.flatnonzero((sent.value[where // 64] >> (where % 64)) & 1)
        rows = [shingles(text).tobytes() for text in batch.column("text").take(chosen).to_pylist()]
        return {"node": [xxhash.xxh3_64_intdigest(r) - (1 << 63) for r in rows], "row": rows}

    texts = bytes_of(docs, id_col, text_col).select("text", place.alias("place"))
    return map_batches(texts, "node bigint, row binary", scan)


def find_links(groups: DataFrame, rows: DataFrame) -> DataFrame:
    """``(a, b)`` that connect the linked nodes of every group in ``groups (hub, node)``."""
    blocks = groups.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node", "hub"), F.col("blocks")).cast("int")
    placed = (
        groups.join(blocks, "hub").withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "hub", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "mine")
        .join(rows, "node")
    )
    target = arrow_schema(groups.sparkSession, "a bigint, b bigint")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes, held, n_left, found = None, [], [], 0, []

        def done() -> None:
            if len(nodes) > 1:
                left = n_left if 0 < n_left < len(nodes) else len(nodes)
                pairs = connect(multiply(held, left), left, len(nodes))
                found.extend((nodes[a], nodes[b]) for a, b in pairs)

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("hub", "i", "j", "mine", "node", "row")]
            for hub, i, j, block, node, row in zip(*columns):
                if (hub, i, j) != task:
                    done()
                    task, nodes, held, n_left = (hub, i, j), [], [], 0
                nodes.append(node)
                held.append(np.frombuffer(row, np.uint64))
                n_left += block == i
            if len(found) > 100_000:
                yield to_batch(dict(zip("ab", zip(*found))), target)
                found.clear()
        done()
        yield to_batch(dict(zip("ab", zip(*found) if found else ([], []))), target)

    n = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = placed.repartition(n, "hub", "i", "j").sortWithinPartitions("hub", "i", "j", "mine", "node")
    return dealt.mapInArrow(scan, "a bigint, b bigint")


def group_rows(docs: DataFrame, id_col: str, text_col: str, exact: bool = False) -> DataFrame:
    """``(id, hash, n_shingles, node)`` of every row; linked rows have the same ``node``, those without words none."""
    known = written(describe(docs, id_col, text_col, exact), "shingle-blocks")
    blocks = known.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = blocks.groupBy("key").agg(F.min("node").alias("_low"), F.max("node").alias("_high"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("_low <> _high").select("key", "n")
    members = written(blocks.join(shared, "key").distinct(), "shared-blocks")
    # The most central node of a group has the most company over all its blocks.
    central = members.groupBy("node").agg(F.sum("n").alias("rank"))
    hubs = members.join(central, "node").groupBy("key").agg(F.max(F.struct("rank", "node"))["node"].alias("hub"))
    groups = written(members.join(hubs, "key").select("hub", "node").distinct(), "row-groups")
    ids = known.join(central, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    rows = rows_of(docs, ids, id_col, text_col).dropDuplicates(["node"])
    links = components(find_links(groups, rows))
    nodes = known.select("id", "hash", "n_shingles", "node")
    return nodes.join(links, "node", "left").select("id", "hash", "n_shingles", F.coalesce("component", "node").alias("node"))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact: bool = False) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, the component being its smallest document id.

    Documents with equal shingles always link.  Those without words, null texts
    included, have no shingles and stay alone.  Repeated rows keep one row each.
    ``exact`` compares all documents that share any of their first columns. It
    misses no link for certain, and costs far more where passages are common.
    """
    nodes = group_rows(docs, id_col, text_col, exact)
    smallest = nodes.where("node is not null").groupBy("node").agg(F.min("id").alias("component_id"))
    return nodes.join(smallest, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of linked ones, that with the smallest id, with all its columns.

    What stays is decided by row: of two texts under one id only the copy
    goes, rows without an id are copies like others and stay only where no
    row with an id does, and of repeated rows one stays.  Documents without
    words aren't copies of each other and all stay.
    """
    nodes = written(group_rows(docs, id_col, text_col).where("node is not null").select("id", "hash", "node"), "linked-rows")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "hash"))
    groups = nodes.groupBy("node").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("node", "first")
    rows = nodes.join(groups, "node").select("id", "hash", (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("hash") == F.col("first.hash"))).alias("stays"))
    # Rows of a group; all others stay as they are.
    copies = written(rows.groupBy("id", "hash").agg(F.max("stays").alias("stays")), "copies")
    key = lambda id_, hash_: F.xxhash64(F.col(id_).cast("string"), hash_)
    hashed = docs.withColumn("_hash", text_hash(text_col)).withColumn("_key", key(id_col, "_hash"))
    here, alone = divide_by_key(hashed, "_key", copies.select(key("id", "hash")))
    same = lambda some: here[id_col].eqNullSafe(some["id"]) & (here["_hash"] == some["hash"])
    staying = copies.where("stays")
    others = here.join(copies, same(copies), "left_anti")
    chosen = here.join(staying, same(staying), "left_semi").dropDuplicates([id_col, "_hash"])
    return alone.unionByName(others).unionByName(chosen).drop("_hash", "_key")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-equal documents that each document belongs to."""
    return link_documents(read_table(spark, data_dir, "documents"))
