"""Token ids in a binary format of bit planes.

A file holds the ids of many documents in a row.  They are cut into blocks of
``BLOCK`` ids; each block is transposed, so that bit (or byte) k of all its ids
lies together in plane k, and each plane is compressed with zstandard on its
own.  High planes of small ids are all zero and vanish; equal high parts
compress well.  An index at the end says where each chunk (block) lies and how
many ids each document has, so that a reader fetches single documents.

    "TKPL" | chunks | zstd(JSON index) | index length, 8 bytes | "TKPL"
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import arrow_schema, map_batches, read_table, texts_of, to_batch, word_encoder
from shelfrank.session import new_run_dir

MAGIC = b"TKPL"
BLOCK = 1 << 16
END_ID = 2
# Rows of text that one file should hold; sets the number of files.
DOCS_PER_FILE = 10_000
# Texts, or ids read back, that a task holds at once beside its encoder.
HELD_BYTES = 1 << 22


def pack_block(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The planes of one block, lowest first, each compressed; planes above the highest id are left out."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    used = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    if not bits:
        return [squeeze(np.ascontiguousarray(p).tobytes()) for p in planes[:used]]
    return [squeeze(np.packbits((p >> k) & 1).tobytes()) for p in planes[:used] for k in range(8)]


def unpack_block(planes: list[bytes], n: int, bits: bool) -> np.ndarray:
    """The ids that ``pack_block`` got."""
    raw = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    if bits:
        raw = [np.unpackbits(p)[:n] for p in raw]
        raw = [sum((raw[i + k] << np.uint8(k) for k in range(1, 8)), raw[i]) for i in range(0, len(raw), 8)]
    out = np.zeros((n, 4), np.uint8)
    for k, plane in enumerate(raw):
        out[:, k] = plane
    return out.view("<u4").ravel()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path on it."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_file(path: str, documents: Iterator[tuple[object, bytes]], bits: bool) -> int:
    """Write ``(doc_id, ids)`` pairs to one file; returns the number of ids."""
    store, name = open_store(path)
    index: dict = {"bits": bits, "docs": [], "lengths": [], "chunks": []}
    offset, waiting = len(MAGIC), bytearray()
    with store.open_output_stream(name, compression=None) as out:
        out.write(MAGIC)

        def flush(least: int) -> None:
            nonlocal offset, waiting
            while len(waiting) > least:
                ids = np.frombuffer(bytes(waiting[: 4 * BLOCK]), "<u4")
                waiting = waiting[4 * BLOCK :]
                planes = pack_block(ids, bits)
                index["chunks"].append([offset, len(ids), [len(p) for p in planes]])
                offset += sum(map(len, planes))
                out.write(b"".join(planes))

        for doc, ids in documents:
            index["docs"].append(doc)
            index["lengths"].append(len(ids) // 4)
            waiting += ids
            flush(4 * BLOCK - 1)
        flush(0)
        tail = zstandard.compress(json.dumps(index).encode())
        out.write(tail + len(tail).to_bytes(8, "little") + MAGIC)
    return sum(index["lengths"])


class TokenFile:
    """Reads one file: its index first, then only the chunks that are asked for."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        end = self.file.size()
        tail = self.file.read_at(12, end - 12)
        if tail[8:] != MAGIC:
            raise ValueError(f"{path} is not a token file, or it is cut short")
        size = int.from_bytes(tail[:8], "little")
        index = json.loads(zstandard.decompress(self.file.read_at(size, end - 12 - size)))
        self.bits, self.docs, self.chunks = index["bits"], index["docs"], index["chunks"]
        self.starts = np.concatenate([[0], np.cumsum(index["lengths"], dtype=np.int64)])

    def _chunk(self, k: int) -> np.ndarray:
        offset, n, sizes = self.chunks[k]
        raw, cuts = self.file.read_at(sum(sizes), offset), np.cumsum([0, *sizes])
        return unpack_block([raw[a:b] for a, b in zip(cuts, cuts[1:])], n, self.bits)

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file."""
        first = start // BLOCK
        parts = [self._chunk(k) for k in range(first, -(-end // BLOCK))] or [np.zeros(0, "<u4")]
        return np.concatenate(parts)[start - first * BLOCK : end - first * BLOCK]

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """``(doc_id, start in the file, ids)`` in order, holding a few chunks at a time."""
        held, base, k = np.zeros(0, "<u4"), 0, 0
        for doc, start, end in zip(self.docs, self.starts[:-1].tolist(), self.starts[1:].tolist()):
            parts = [held[start - base :]]
            while base + len(held) < end:
                base, held, k = base + len(held), self._chunk(k), k + 1
                parts.append(held)
            ids = np.concatenate(parts)[: end - start] if len(parts) > 1 else parts[0][: end - start]
            yield doc, start, ids


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, bits: bool = False,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text and write files of token planes under ``path`` in ascending id order.

    Returns one row a file: ``part, path, n_tokens``; parts are in id order.
    Files have names of their own, so a task that runs twice leaves a spare
    file that no row names.  A null text is empty and has the end id alone;
    rows with equal ids stay next to each other; null ids come first.
    """
    spark = docs.sparkSession
    n_docs = docs.count()
    n_files = max(1, min(10_000, -(-n_docs // DOCS_PER_FILE)))
    # Bounds come from the ids alone, so texts are encoded and moved once.
    shares = [k / n_files for k in range(1, n_files)]
    cuts = docs.select(F.percentile_approx(id_col, shares, 100_000)).first()[0] if shares else []
    bounds = sorted(set(cuts or []))
    part = F.array_size(F.filter(F.lit(bounds), lambda b: b < F.col("id"))) if bounds else F.lit(0)
    wanted = arrow_schema(spark, "part int, path string, n_tokens bigint")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, i, t) for b in batches for p, i, t in zip(*(b.column(c).to_pylist() for c in ("part", "id", "text"))))
        encoder, end = word_encoder(tokenizer, keep_space=True), np.array([end_id], "<u4").tobytes()
        ahead = next(rows, None)
        while ahead:
            now = ahead[0]

            def of_part():
                nonlocal ahead
                while ahead and ahead[0] == now:
                    yield ahead[1], encoder.encode(ahead[2]) + end
                    ahead = next(rows, None)

            name = f"{path}/tokens-{now:05d}-{uuid.uuid4().hex}.tkpl"
            total = write_file(name, of_part(), bits)
            yield to_batch({"part": [now], "path": [name], "n_tokens": [total]}, wanted)

    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", HELD_BYTES)
    store, folder = open_store(path)
    store.create_dir(folder, recursive=True)
    placed = texts_of(docs, id_col, text_col).withColumn("part", part).repartitionById(len(bounds) + 1, F.col("part"))
    files = placed.sortWithinPartitions("part", "id").mapInArrow(save, "part int, path string, n_tokens bigint")
    # A few bytes for each file; kept, since running the writer again would name other files.
    rows = sorted(tuple(r) for r in files.collect())
    return spark.createDataFrame(rows, "part int, path string, n_tokens bigint")


def read_tokens(files: DataFrame) -> DataFrame:
    """``(doc_id, start, ids)`` of the files that ``write_tokens`` names; ``start`` counts over all files."""
    base, starts = 0, []
    for part, path, n in sorted(tuple(r) for r in files.select("part", "path", "n_tokens").collect()):
        starts.append((path, base))
        base += n
    spark = files.sparkSession
    wanted = arrow_schema(spark, "doc_id bigint, start bigint, ids binary")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                rows: list = []
                size = 0
                for doc, start, ids in TokenFile(path).documents():
                    rows.append((doc, first + start, ids.tobytes()))
                    size += len(rows[-1][2])
                    if size > HELD_BYTES:
                        yield to_batch(dict(zip(wanted.names, zip(*rows))), wanted)
                        rows, size = [], 0
                if rows:
                    yield to_batch(dict(zip(wanted.names, zip(*rows))), wanted)

    listed = spark.createDataFrame(starts, "path string, first bigint")
    return listed.repartition(max(1, len(starts))).mapInArrow(load, "doc_id bigint, start bigint, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as plane files and report what the files hold."""
    import os

    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(read_table(spark, data_dir, "documents"), new_run_dir(spark, "token-planes"), tokenizer)

    def digest(batch) -> dict:
        ids = batch.column("ids").to_pylist()
        return {
            "doc_id": batch.column("doc_id"), "start": batch.column("start"),
            "n_tokens": [len(x) // 4 for x in ids], "ids_crc32": [zlib.crc32(x) for x in ids],
        }

    return map_batches(read_tokens(files), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint", digest)
