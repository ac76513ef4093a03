"""Pack documents into short training sequences by first-fit decreasing, with no padding.

Documents are dealt into random groups of bounded size, each packed on its own
in the task that encoded it, so only texts move.  What a document has beyond
whole sequences is placed, longest first, into the first open sequence with
room.  A tournament tree over the free room of all sequences finds it in a
logarithmic number of steps.

What first fit leaves open is closed by cutting the documents of the emptiest
sequences.  The last of them is cut into sequences whose lengths are powers of
two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import BATCH_BYTES, arrow_schema, read_table, texts_of, to_batch, word_encoder

CAPACITY = 1024
END_ID = 0
# Tokens in a group; at four bytes each they are held by one task.
GROUP_TOKENS = 8_000_000
SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

# A part of a document: which one, where it begins there, and how long it is.
Part = tuple[int, int, int]


class RoomTree:
    """Free room of numbered bins; every inner node holds the larger room of its two children."""

    def __init__(self, n_bins: int, capacity: int):
        self.leaves = 1 << max(0, n_bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, need: int) -> int:
        """Take ``need`` from the first bin that has it, and return its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < need:
                node += 1
        found = node - self.leaves
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
        return found


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each length; longer ones are placed first, each into the first bin with room."""
    tree = RoomTree(len(lengths), capacity)
    bins = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    bins[order] = [tree.place(need) for need in lengths[order].tolist()]
    return bins


def close_gaps(bins: list[list[Part]], capacity: int) -> list[list[Part]]:
    """Cut the parts of the emptiest bins to fill all others; every bin is then full or a power of two long."""
    filled = lambda parts: sum(length for _, _, length in parts)
    bins = sorted(bins, key=filled)
    rooms = [capacity - filled(parts) for parts in bins]
    loose: list[Part] = []
    low, high = 0, len(bins) - 1
    while low <= high:
        if not rooms[high]:
            high -= 1
        elif loose:
            doc, start, length = loose.pop()
            taken = min(length, rooms[high])
            bins[high].append((doc, start, taken))
            rooms[high] -= taken
            if taken < length:
                loose.append((doc, start + taken, length - taken))
        else:
            loose = bins[low]
            low += 1
    done = bins[high + 1 :]
    left = filled(loose)
    while left:
        size = min(capacity, 1 << (left.bit_length() - 1))
        left -= size
        parts: list[Part] = []
        while size:
            doc, start, length = loose.pop()
            taken = min(length, size)
            parts.append((doc, start, taken))
            size -= taken
            if taken < length:
                loose.append((doc, start + taken, length - taken))
        done.append(parts)
    return done


def pack_group(lengths: list[int], capacity: int) -> list[list[Part]]:
    """Sequences of the documents with these ``lengths``, each as the parts that lie in it in a row."""
    whole = [
        [(doc, start, capacity)] for doc, length in enumerate(lengths) for start in range(0, length - capacity + 1, capacity)
    ]
    rest = [(doc, length - length % capacity, length % capacity) for doc, length in enumerate(lengths) if length % capacity]
    open_bins: dict[int, list[Part]] = {}
    for part, number in zip(rest, first_fit_decreasing(np.array([r[2] for r in rest], np.int64), capacity).tolist()):
        open_bins.setdefault(number, []).append(part)
    return whole + close_gaps(list(open_bins.values()), capacity)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY,
    id_col: str = "doc_id", text_col: str = "text", group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Encode all texts with a byte-level ``tokenizers`` file and pack them into sequences.

    Returns one row for each part of a document: its id, ``start`` (its place
    in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset``
    there, and ``ids`` as little-endian unsigned 32-bit integers.  Every
    sequence holds ``capacity`` tokens or a power of two.

    Each document ends with ``end_id``; a null or empty text has that alone.
    Repeated rows are packed as often as they occur, null ids stay null, and
    no documents give no rows.  A document is held whole by one task.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, {SCHEMA}"
    target = arrow_schema(spark, schema)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, keep_space=True), np.array([end_id], "<u4").tobytes()
        keys, held, size, sequence = [], [], 0, TaskContext.get().partitionId() << 40

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for parts in pack_group([len(ids) // 4 for ids in held], capacity):
                offset = 0
                for doc, start, length in parts:
                    ids = held[doc]
                    rows.append((keys[doc], start, length, len(ids) // 4, sequence, offset, ids[4 * start : 4 * (start + length)]))
                    offset += length
                sequence += 1
                if len(rows) > 10_000:
                    yield to_batch(dict(zip(target.names, zip(*rows))), target)
                    rows.clear()
            if rows:
                yield to_batch(dict(zip(target.names, zip(*rows))), target)
            keys.clear()
            held.clear()

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                keys.append(key)
                held.append(encoder.encode(text) + end)
                size += len(held[-1]) // 4
                if size >= group_tokens:
                    yield from packed()
                    size = 0
        yield from packed()

    # Rows are dealt out in turn, so no key can fill a group; the order by hash
    # mixes them, and makes a repeated task give the same sequences.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts_of(docs, id_col, text_col).repartition(n_tasks)
    return dealt.sortWithinPartitions(F.xxhash64("text", "id"), "id").mapInArrow(scan, schema)


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def short_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every part of every document lies in sequences of at most 1,024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), byte_tokenizer())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
