"""A class-based bigram model of words, trained on a corpus and used to score texts.

Exchange clustering puts words into classes so that the class of a word tells
as much as possible about the class of the next.  The probability of a word
is then that of its class after the previous one, times that of the word
within its class.  The most frequent words are clustered first, as what the
others are next to: after that every word of some frequency chooses the
class that suits its neighbours.  Only words rarer than that go by how they
end.  Class transitions are smoothed with class frequencies and words with half
a count, one unseen word in each class included, so that all probabilities add
up to one.

Words are cut at ASCII white space, A to Z count as lower case, and an end
token follows every text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import arrow_schema, bytes_of, map_batches, read_table, to_batch, written

# Contains white space, so no word is equal to it.
END = b"\n"
CLASSES = 64
# Words clustered first, and groups of endings for all others.
SINGLE_WORDS = 1_000
# Of all others, those that occur as often choose a class of their own.
MIN_COUNT = 5
# Places in the table of those choices, by hash; it has this size for any corpus.
# Words at one place share the choice, which is rare up to some million words.
PLACES = 1 << 24
PAGE = 1 << 12
NO_CHOICE, NOT_CHOSEN = 255, 254
ENDINGS = 64
# The most frequent words go to every task with their counts; the counts of others are joined.
SENT_WORDS = 100_000
# Times that all units are looked at; most are settled after two or three.
SWEEPS = 10
TRANSITION_SHARE = 0.9
# Different words that a task counts before it passes them on.
HELD_WORDS = 500_000


def ending(word: bytes) -> int:
    return SINGLE_WORDS + 1 + zlib.crc32(word[-2:]) % ENDINGS


UNITS = SINGLE_WORDS + 1 + ENDINGS


def place(word: bytes) -> int:
    """Equal to ``pmod(xxhash64(word), PLACES)`` in Spark."""
    return xxhash.xxh64_intdigest(word, 42) % PLACES


class Units(dict):
    """The unit of each word: its own for frequent ones, else that of its ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            return ending(word)
        unit = self[word] = ending(word)
        return unit


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, ending, n)`` of all tokens, the end token included."""
    schema = "word binary, ending int, n bigint"
    target = arrow_schema(texts.sparkSession, schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def told() -> pa.RecordBatch:
            out = to_batch({"word": list(counts), "ending": list(map(ending, counts)), "n": list(counts.values())}, target)
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(text.lower().split())
                counts[END] += 1
            if len(counts) > HELD_WORDS:
                yield told()
        yield told()

    return texts.select("text").mapInArrow(scan, schema).groupBy("word", "ending").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, single: dict[bytes, int]) -> DataFrame:
    """``(a, b, n)``: how often unit b follows unit a; a text begins after an end token."""
    schema = "a int, b int, n bigint"
    target = arrow_schema(texts.sparkSession, schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, counts = Units(single), np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            codes = [units[END]]
            for text in batch.column("text").to_pylist():
                codes += [units[w] for w in text.lower().split()]
                codes.append(units[END])
            row = np.array(codes)
            counts += np.bincount(row[:-1] * UNITS + row[1:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        for at in range(0, len(seen), 100_000):
            part = seen[at : at + 100_000]
            yield to_batch({"a": part // UNITS, "b": part % UNITS, "n": counts[part]}, target)

    return texts.select("text").mapInArrow(scan, schema).groupBy("a", "b").agg(F.sum("n").alias("n"))


def x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_class(now: int, after: np.ndarray, before: np.ndarray, between: np.ndarray) -> int:
    """The class in which a unit explains most, given how often classes follow it, precede it and each other."""
    rest = between.copy()
    rest[now] -= after
    rest[:, now] -= before
    rest = np.maximum(rest, 0)
    # Classes that the unit is never next to make no difference.
    a, b = np.flatnonzero(after), np.flatnonzero(before)
    follow, lead = rest[:, a], rest[b]
    gain = (x_log_x(follow + after[a]) - x_log_x(follow)).sum(axis=1) + (x_log_x(lead + before[b, None]) - x_log_x(lead)).sum(axis=0)
    for totals, n in ((rest.sum(axis=1), after.sum()), (rest.sum(axis=0), before.sum())):
        gain -= x_log_x(totals + n) - x_log_x(totals)
    return int(gain.argmax())


def exchange(follow: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move one unit after the other to the class in which it explains most, until none moves or ``SWEEPS`` are over.

    ``follow`` holds how often each unit follows each other one.  Every move
    counts at once: units that move at the same time chase each other and may all end in one class.
    """
    classes = classes.copy()
    between = np.zeros((CLASSES, CLASSES))
    np.add.at(between, (classes[:, None], classes[None, :]), follow)
    for _ in range(SWEEPS):
        moved = False
        for unit, (after, before) in enumerate(zip(follow, follow.T)):
            old, itself = classes[unit], follow[unit, unit]
            after, before = (np.bincount(classes, n, CLASSES) for n in (after, before))
            after[old] -= itself
            before[old] -= itself
            new = best_class(old, after, before, between)
            if new != old:
                for place, sign in ((old, -1), (new, 1)):
                    between[place] += sign * after
                    between[:, place] += sign * before
                    between[place, place] += sign * itself
                classes[unit], moved = new, True
        if not moved:
            break
    return classes


def cluster(pairs: DataFrame, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often classes follow each other.

    One task works on ``pairs``: for any corpus they have no more rows than there are pairs of units.
    """
    start = np.zeros(UNITS, np.int64)
    start[np.argsort(-frequency, kind="stable")] = np.arange(UNITS) % CLASSES

    def run(group):
        follow = np.zeros((UNITS, UNITS))
        follow[group["a"], group["b"]] = group["n"]
        classes = exchange(follow, start)
        return group[:0].reindex(range(UNITS)).assign(unit=range(UNITS), **{"class": classes})[["unit", "class"]]

    known = written(pairs.groupBy().applyInPandas(run, "unit int, class int"), "unit-classes")
    classes = start.copy()
    for unit, new in known.collect():
        classes[unit] = new
    side = lambda name: F.broadcast(known.select(F.col("unit").alias(name), F.col("class").alias(f"class_{name}")))
    between = np.zeros((CLASSES, CLASSES))
    for a, b, n in pairs.join(side("a"), "a").join(side("b"), "b").groupBy("class_a", "class_b").agg(F.sum("n")).collect():
        between[a, b] = n
    return classes, between


@dataclass
class WordClasses:
    """The class of every possible word, in bounded memory."""

    units: dict[bytes, int]
    unit_class: np.ndarray
    chosen: np.ndarray

    def of(self, word: bytes) -> int:
        unit = self.units.get(word)
        if unit is None:
            choice = int(self.chosen[place(word)])
            if choice < CLASSES:
                return choice
            unit = ending(word)
        return int(self.unit_class[unit])


class KnownClasses(dict):
    """For each word its class and, in the higher bits, one more than its place if it may choose there."""

    def __init__(self, classes: WordClasses):
        super().__init__()
        self.classes = classes

    def __missing__(self, word: bytes) -> int:
        code = self.classes.of(word)
        if word not in self.classes.units and self.classes.chosen[place(word)] != NO_CHOICE:
            code |= (place(word) + 1) << 8
        if len(self) < HELD_WORDS:
            self[word] = code
        return code

    def row(self, batch: pa.RecordBatch) -> np.ndarray:
        """Codes of all texts, with an end token before, between and after them."""
        codes = [self[END]]
        for text in batch.column("text").to_pylist():
            codes += map(self.__getitem__, text.lower().split())
            codes.append(codes[0])
        return np.array(codes, np.int64)


def table_of(values: DataFrame) -> np.ndarray:
    """One byte for each place, from ``values (place, value)``; others are ``NO_CHOICE``.

    Whole pages of the table are put together in the tasks, so that the driver gets no more than its size.
    """

    def page(group):
        out = np.full(PAGE, NO_CHOICE, np.uint8)
        out[group["place"].to_numpy() % PAGE] = group["value"]
        return group[:1].assign(page=group["place"].iloc[0] // PAGE, bytes=out.tobytes())[["page", "bytes"]]

    table = np.full(PLACES, NO_CHOICE, np.uint8)
    for at, cells in values.groupBy(F.floor(F.col("place") / PAGE)).applyInPandas(page, "page int, bytes binary").collect():
        table[at * PAGE : (at + 1) * PAGE] = np.frombuffer(cells, np.uint8)
    return table


def count_neighbours(texts: DataFrame, classes: WordClasses) -> DataFrame:
    """``(place, now, counts)`` for the words that may choose: how often each class follows them and comes before them."""
    target = arrow_schema(texts.sparkSession, "key bigint, n bigint")
    sent = texts.sparkSession.sparkContext.broadcast(classes)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = KnownClasses(sent.value), []

        def told() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            for at in range(0, len(keys), 500_000):
                yield to_batch({"key": keys[at : at + 500_000], "n": n[at : at + 500_000]}, target)

        for batch in batches:
            row = known.row(batch)
            now, at = row & 255, np.flatnonzero(row >> 8)
            own = (((row[at] >> 8) - 1) * CLASSES + now[at]) * 2 * CLASSES
            held += [own + now[at + 1], own + CLASSES + now[at - 1]]
            if sum(map(len, held)) > 4_000_000:
                yield from told()
        if held:
            yield from told()

    own = F.floor(F.col("key") / (2 * CLASSES))
    # Tasks have added up their own counts; all counts of a word meet in one partition.
    counts = texts.select("text").mapInArrow(scan, "key bigint, n bigint").select(
        F.floor(own / CLASSES).alias("place"), (own % CLASSES).alias("now"), (F.col("key") % (2 * CLASSES)).alias("at"), "n"
    ).repartition("place").groupBy("place", "at").agg(F.sum("n").alias("n"), F.max("now").alias("now"))
    return counts.groupBy("place").agg(F.max("now").alias("now"), F.collect_list(F.struct("at", "n")).alias("counts"))


def choose_classes(texts: DataFrame, counts: DataFrame, classes: WordClasses, between: np.ndarray) -> WordClasses:
    """Let every word with at least ``MIN_COUNT`` tokens choose the class in which it explains most.

    A choice has to gain what it takes to state it; else chance would move words that were seen a few times.
    """
    places = F.pmod(F.xxhash64("word"), F.lit(PLACES)).alias("place")
    able = counts.where((F.col("n") >= MIN_COUNT) & ~F.col("word").isin(list(classes.units))).select(places).distinct()
    classes = WordClasses(classes.units, classes.unit_class, table_of(able.withColumn("value", F.lit(NOT_CHOSEN))))

    # What each class makes of a word's neighbours; a few words more or less don't change it.
    seen = np.log(between + 0.5)
    makes = np.vstack([(seen - np.log(between.sum(axis=1) + 0.5)[:, None]).T, seen - np.log(between.sum(axis=0) + 0.5)])

    def choose(batch) -> dict:
        now, lists = batch.column("now").to_numpy(), batch.column("counts")
        cells = lists.flatten()
        word = np.repeat(np.arange(len(now)), lists.value_lengths().to_numpy())
        n = np.bincount(word * 2 * CLASSES + cells.field("at").to_numpy(), cells.field("n").to_numpy(), len(now) * 2 * CLASSES)
        gain = n.reshape(-1, 2 * CLASSES) @ makes
        gain[np.arange(len(now)), now] += np.log(CLASSES)
        return {"place": batch.column("place"), "value": gain.argmax(axis=1)}

    chosen = map_batches(count_neighbours(texts, classes), "place bigint, value int", choose)
    return WordClasses(classes.units, classes.unit_class, table_of(chosen))


def count_steps(texts: DataFrame, classes: WordClasses) -> np.ndarray:
    """How often each class follows each other one."""
    sent = texts.sparkSession.sparkContext.broadcast(classes)
    target = arrow_schema(texts.sparkSession, "step int, n bigint")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = KnownClasses(sent.value), np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            row = known.row(batch) & 255
            counts += np.bincount(row[:-1] * CLASSES + row[1:], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield to_batch({"step": seen, "n": counts[seen]}, target)

    out = np.zeros(CLASSES * CLASSES)
    for step, n in texts.select("text").mapInArrow(scan, "step int, n bigint").groupBy("step").agg(F.sum("n")).collect():
        out[step] = n
    return out.reshape(CLASSES, CLASSES)


def class_masses(counts: DataFrame, classes: WordClasses) -> np.ndarray:
    """The mass of each class: its words' counts, half a count each, and half a count for an unseen one."""
    sent = counts.sparkSession.sparkContext.broadcast(classes)

    def scan(batch) -> dict:
        found = [sent.value.of(word) for word in batch.column("word").to_pylist()]
        mass = np.bincount(found, batch.column("n").to_numpy() + 0.5, CLASSES)
        return {"class": np.arange(CLASSES), "mass": mass}

    out = np.full(CLASSES, 0.5)
    for k, mass in map_batches(counts.select("word", "n"), "class int, mass double", scan).groupBy("class").agg(F.sum("mass")).collect():
        out[k] += mass
    return out


@dataclass
class ClassModel:
    """What scoring needs besides the counts of rare words."""

    words: dict[bytes, int]
    log_count: np.ndarray
    word_class: np.ndarray
    classes: WordClasses
    log_mass: np.ndarray
    log_step: np.ndarray
    n_tokens: int
    n_words: int
    counts: DataFrame | None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None}


def frequent_words(counts: DataFrame) -> DataFrame:
    """The ``SENT_WORDS`` most frequent words and few others.

    A limit alone would have every task send as many words to the driver.
    """
    level = F.floor(8 * F.log2("n"))
    above = 0
    for at, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        if above + n > SENT_WORDS:
            # Of the last level, about as many as are wanted, by chance.
            share = min(1.0, 1.1 * (SENT_WORDS - above) / n + 1_000 / n)
            chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
            return counts.where((level > at) | ((level == at) & chosen))
        above += n
    return counts


def fit(texts: DataFrame) -> ClassModel:
    """Train on ``texts (text)``, UTF-8 bytes; every token counts."""
    counts = written(count_words(texts), "word-counts")
    total, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = frequent_words(counts.where(F.col("word") != END)).orderBy(F.desc("n"), "word").limit(SENT_WORDS).toPandas()
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = [END, *map(bytes, top["word"])]
    n = np.array([ends, *top["n"]], np.float64)
    single = {w: k for k, w in enumerate(words[: SINGLE_WORDS + 1])}

    # Counts of the units; each word of an ending adds half a count.
    mass = np.zeros(UNITS)
    for e, count, different in counts.where(F.col("word") != END).groupBy("ending").agg(F.sum("n"), F.count(F.lit(1))).collect():
        mass[e] = count + different / 2
    np.subtract.at(mass, top["ending"].to_numpy(np.int64)[:SINGLE_WORDS], n[1 : SINGLE_WORDS + 1] + 0.5)
    mass[: len(single)] = n[: len(single)] + 0.5

    pairs = written(count_pairs(texts, single), "unit-pairs")
    unit_class, between = cluster(pairs, mass)
    classes = WordClasses(single, unit_class, np.full(PLACES, NO_CHOICE, np.uint8))
    classes = choose_classes(texts, counts, classes, between)
    between = count_steps(texts, classes)
    class_mass = class_masses(counts, classes)
    share = class_mass / class_mass.sum()
    seen = between.sum(axis=1, keepdims=True)
    step = np.where(seen > 0, TRANSITION_SHARE * between / np.maximum(seen, 1) + (1 - TRANSITION_SHARE) * share, share)
    with np.errstate(divide="ignore"):
        return ClassModel(
            {w: k for k, w in enumerate(words)}, np.log10(n + 0.5), np.array([classes.of(w) for w in words]), classes,
            np.log10(class_mass), np.log10(step), int(total), int(n_words), counts,
        )


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score ``docs (text, ...)``: adds ``n_tokens, n_known, base_score, score`` in place of the text.

    ``score`` is the model's log10 probability of the whole text with its end
    token, ``base_score`` that of single words with half a count added.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name != "text"]
    base_mass = np.log10(model.n_tokens + 0.5 * (model.n_words + 1))

    def scan(batch) -> dict:
        m: ClassModel = sent.value
        out: dict = {k: [] for k in ("n_tokens", "_known", "_base", "_score", "_rare")}
        find = m.words.get
        for text in batch.column("text").to_pylist():
            words = text.lower().split()
            words.append(END)
            code = np.array([find(w, -1) for w in words])
            known = code >= 0
            classes = m.word_class[code]
            rare = np.flatnonzero(~known).tolist()
            if rare:
                classes[rare] = [m.classes.of(words[k]) for k in rare]
            counted = m.log_count[code[known]].sum()
            steps = m.log_step[np.concatenate([m.word_class[:1], classes[:-1]]), classes]
            out["n_tokens"].append(len(words))
            out["_known"].append(int((known & (code > 0)).sum()) + int(m.log_count[0] > 0))
            out["_base"].append(counted - len(words) * base_mass)
            out["_score"].append(counted + (steps - m.log_mass[classes]).sum())
            # Signed, and with Spark's seed, as xxhash64() gives it.
            out["_rare"].append(np.array([xxhash.xxh64_intdigest(words[k], 42) for k in rare], np.uint64).view(np.int64))
        return {f.name: batch.column(f.name) for f in kept} | out

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    shape = f"{columns}, n_tokens bigint, _known bigint, _base double, _score double, _rare array<bigint>"
    scored = written(map_batches(docs, shape, scan).withColumn("_row", F.monotonically_increasing_id()), "word-scores")
    counts = model.counts.select(F.xxhash64("word").alias("_word"), F.col("n").alias("_n"))
    rare = (
        scored.select("_row", F.explode("_rare").alias("_word")).join(counts, "_word", "left")
        .groupBy("_row").agg(F.sum(F.log10(F.coalesce("_n", F.lit(0)) + 0.5)).alias("_more"), F.count("_n").alias("_found"))
    )
    more = F.coalesce("_more", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *[f.name for f in kept], "n_tokens", (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        (F.col("_base") + more).alias("base_score"), (F.col("_score") + more).alias("score"),
    )


def held_out(id_col: str = "doc_id"):
    """One document in five, by a checksum of its id, is kept from training; null ids are not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents that aren't held out and score all of them.

    Null texts count as empty: they have the end token alone.  Repeated rows are
    counted and scored as often as they occur.
    """
    texts = bytes_of(docs, id_col, text_col).withColumnRenamed("id", id_col).withColumn("held_out", held_out(id_col))
    model = fit(texts.where("not held_out"))
    return score(texts, model).withColumn("train_tokens", F.lit(model.n_tokens).cast("bigint"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the class model, trained on four fifths of the documents, expects each of them."""
    return score_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
