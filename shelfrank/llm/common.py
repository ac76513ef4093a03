"""Helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import new_run_dir

# Memory for one Arrow batch of texts handed to a Python worker.
BATCH_BYTES = "16m"
# Bits of a bitmap of keys that is sent to every task; 16 MB.
MAX_BITS = 1 << 27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; the path may be on any store that Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(
    df: DataFrame, schema: str, function: Callable[[pa.RecordBatch], Iterator[dict] | dict]
) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it gives dicts of column name to values.

    Batches are bounded in bytes, so that very long texts don't pile up in a worker.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    target = arrow_schema(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            for part in [out] if isinstance(out, dict) else out:
                yield to_batch(part, target)

    return df.mapInArrow(run, schema)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], Sequence[bool]]) -> DataFrame:
    """The rows of ``df`` that ``keep`` marks, with all their columns."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def divide_by_key(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose 64-bit ``key`` may be in ``keys``, and those whose key is not.

    A bitmap of bounded size goes to every task, so that rows which a later
    join would only pass on need not move.  The larger ``keys``, the more other
    rows are among the first; none is missing there.
    """
    keys = keys.select(F.col(keys.columns[0]).alias("key"))
    bits = min(MAX_BITS, max(1 << 16, 1 << (8 * keys.count()).bit_length()))
    place = F.pmod("key", F.lit(bits))
    mark = F.expr(f"shiftleft(1, cast(pmod(key, {bits}) % 8 AS int))")
    bitmap = np.zeros(bits // 8, np.uint8)
    for at, bit in keys.groupBy(F.floor(place / 8)).agg(F.bit_or(mark)).toLocalIterator():
        bitmap[at] = bit
    sent = df.sparkSession.sparkContext.broadcast(bitmap)

    def marked(batch: pa.RecordBatch) -> np.ndarray:
        where = batch.column(key).to_numpy() % bits
        return (sent.value[where // 8] >> (where % 8)) & 1 == 1

    return filter_batches(df, marked), filter_batches(df, lambda batch: ~marked(batch))


def text_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8; null ones are empty."""
    return [(text or "").encode() for text in column.to_pylist()]


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` with null texts as empty ones; every other column is left behind."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def bytes_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like ``texts_of``, with each text as its UTF-8 bytes."""
    return texts_of(docs, id_col, text_col).withColumn("text", F.col("text").cast("binary"))


def written(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Cuts the lineage and outlives lost executors; columns stay prunable.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _byte_letters() -> dict[int, int]:
    """The visible character that byte-level vocabularies write for each byte; printable ones stand for themselves."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + k for k, b in enumerate(hidden)}


class Learned(dict):
    """Works out the value of a key when it is first asked for."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.learn(key)
        return value


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of words seen before.

    Byte-level and word-level BPE both cut a text before a space that a
    visible character follows, so the ids of a text are those of its words in
    a row.  ``keep_space`` leaves that space with the word, as byte-level
    vocabularies need.  A new word of Latin letters, perhaps with marks or a
    line break behind it, is cut here and goes straight to the merges of the
    vocabulary; all others take the library's whole way.  Each memory is
    emptied at ``limit`` entries.
    """

    CUT = re.compile(r" (?=\S)")
    LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
    MARKS = "[.,;:!?#*$%&]*"
    PLAIN = re.compile(f"( ?{LETTERS})({MARKS})(?:(\n)({LETTERS})({MARKS}))?")
    BYTE_LETTERS = _byte_letters()
    SPACE = chr(BYTE_LETTERS[ord(" ")])

    def __init__(self, path: str, keep_space: bool, limit: int = 300_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.keep_space = keep_space
        self.limit = limit
        self.known = Learned(self.encode_word)
        self.parts = Learned(self._part)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _part(self, part: str) -> bytes:
        """The ids of letters in a row, with or without a space before them, or of marks."""
        form = part.lower() if self.lower else part
        if not part[-1].isalpha() or len(form) != len(part):
            return self._whole(part)
        if form.isascii():
            form = form.replace(" ", self.SPACE)
        else:
            form = form.encode().decode("latin-1").translate(self.BYTE_LETTERS)
        found = [t.id for t in self.model.tokenize(form)]
        return pack(f"<{len(found)}I", *found)

    def encode_word(self, word: str) -> bytes:
        """The ids of a word that a space comes before, without that space."""
        word = " " + word if self.keep_space else word
        plain = self.PLAIN.fullmatch(word)
        if not plain:
            return self._whole(word)
        # Letters alone are remembered as a word, so not as a part too.
        return self._part(word) if plain[1] == word else b"".join([self.parts[part] for part in plain.groups() if part])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        # Without double spaces every space begins a word or ends the text.
        head, *words = self.CUT.split(text) if "  " in text else text.split(" ")
        for memory in (self.known, self.parts):
            if len(memory) > self.limit:
                memory.clear()
        return (self._whole(head) if head else b"") + b"".join([self.known[word] for word in words])


@lru_cache(maxsize=2)
def word_encoder(path: str, keep_space: bool) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that its words are learned once."""
    return WordEncoder(path, keep_space)
