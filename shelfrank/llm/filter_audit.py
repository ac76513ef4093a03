"""How document filters overlap, and what each removes in every order of applying them.

Five filters look at whole texts: too few words (A), too few distinct words
(B), too many capitals (C), markup characters (D), and a text that an earlier
document has already (E).  An existential self-join marks E: a left-semi join
on hash, exact text and smaller id.  Its documents are united with those that
fail A to D, and each document's failures become one combination.  There are at
most 32 of them, so everything that any order of the filters does follows from
their counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.common import divide_by_key, read_table, written

FILTERS = "ABCDE"
WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKUP = r"[#$%&*|]"

# One row for each part, order of the filters and step; views ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), counted AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        length(regexp_replace(text, '[^A-Z]', '', 'g')) AS capitals,
        min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts
), failed AS (
    SELECT part, doc_id,
        (len(words) < 200)::INT + 2 * (100 * len(list_distinct(words)) < 50 * len(words))::INT
        + 4 * (100 * capitals > 3 * length(text))::INT + 8 * regexp_matches(text, '[#$%&*|]')::INT
        + 16 * coalesce(doc_id > first_id, false)::INT AS failures
    FROM counted
), kinds AS (
    SELECT part, failures, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter, unnest([1, 2, 4, 8, 16]) AS bit
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE a.bit + b.bit + c.bit + d.bit + e.bit = 31 AND (a.bit | b.bit | c.bit | d.bit | e.bit) = 31
), steps AS (
    SELECT filter_order, step::INT AS step, l.bit AS own,
        (SELECT coalesce(sum(p.bit), 0)::INT FROM letters p WHERE instr(filter_order, p.letter) < step) AS earlier
    FROM orders, range(1, 6) s(step), letters l WHERE l.letter = filter_order[step]
)
SELECT part, filter_order, step,
    coalesce(sum(n) FILTER (failures & (own | earlier) = 0), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (failures & own > 0 AND failures & earlier = 0), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (failures & own > 0 AND failures & earlier > 0), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (failures = own), 0)::BIGINT AS unique_fails,
    coalesce(sum(good) FILTER (failures & own > 0 AND failures & earlier = 0), 0)::BIGINT AS good_lost,
    coalesce(sum(toxic) FILTER (failures & own > 0 AND failures & earlier = 0), 0)::BIGINT AS toxic_lost,
    coalesce(sum(n * 120 // nullif(bit_count(failures), 0)) FILTER (failures & own > 0), 0)::BIGINT AS shapley
FROM kinds, steps GROUP BY part, filter_order, step
"""


def text_failures(text: Column) -> Column:
    """Which of the filters A to D a text fails, one bit each from the lowest."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    tests = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(MARKUP),
    ]
    return sum(((test.cast("int") * (1 << k)) for k, test in enumerate(tests)), F.lit(0))


def later_copies(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """``(id, part, hash)`` of the rows of ``texts (id, part, hash, text)`` whose text a smaller id has.

    The right side of the self-join has one row for each text, with its
    smallest id, so a text that fills a third of the corpus is combined before
    it moves; on the left, adaptive execution deals such a text's rows out to
    several tasks.
    """
    shared, _ = divide_by_key(texts, "hash", hashes)
    earlier = shared.groupBy(F.col("hash").alias("_hash"), F.col("text").alias("_text")).agg(F.min("id").alias("_first"))
    same = (F.col("hash") == F.col("_hash")) & (F.col("text") == F.col("_text")) & (F.col("_first") < F.col("id"))
    return shared.join(earlier, same, "left_semi").select("id", "part", "hash")


def failure_counts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """``(part, failures, n, good, toxic)``: documents by the combination of filters that they fail.

    ``failures`` has one bit for each of the filters A to E, A the lowest.  A
    null text is empty, a null part the empty string.  Repeated rows count as
    often as they occur and aren't copies of each other; rows without an id are
    never copies and have no label.  No documents give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    facts = written(texts.select("id", "part", "hash", text_failures(F.col("text")).alias("failures")), "text-failures")
    ids = facts.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    copies = later_copies(texts, written(ids.where("low < high").select("hash"), "repeated-texts"))
    marks = facts.withColumn("n", F.lit(1)).unionByName(
        copies.select("*", F.lit(1 << FILTERS.index("E")).alias("failures"), F.lit(0).alias("n"))
    )
    combined = marks.groupBy("id", "part", "hash").agg(F.bit_or("failures").alias("failures"), F.sum("n").alias("n"))
    # Sums by id keep an id that many rows share, or that they all lack, from one join task.
    combined = combined.groupBy("id", "part", "failures").agg(F.sum("n").alias("n"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    share = lambda name: F.coalesce(F.sum(F.col("n") * F.col(name)), F.lit(0)).alias(name)
    return combined.join(known, "id", "left").groupBy("part", "failures").agg(share("good"), share("toxic"), F.sum("n").alias("n"))


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of all orders, from ``failure_counts``.

    A document that fails k filters is removed by each of them in 1/k of all
    orders, which gives the Shapley column.
    """
    orders = " ".join("".join(p) for p in permutations(FILTERS))
    bits = lambda letters: f"aggregate(split({letters}, ''), 0, (sum, f) -> sum + if(f = '', 0, shiftleft(1, instr('{FILTERS}', f) - 1)))"
    # A part has one entry for each combination, 32 at most.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failures", "n", "good", "toxic")).alias("kinds"))
    rows = (
        parts.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.expr(bits("substring(filter_order, step, 1)")))
        .withColumn("earlier", F.expr(bits("left(filter_order, step - 1)")))
    )

    def total(where: str, value: str = "k.n") -> Column:
        return F.expr(f"aggregate(filter(kinds, k -> {where}), 0L, (sum, k) -> sum + {value})")

    fails, free = "k.failures & own > 0", "k.failures & earlier = 0"
    return rows.select(
        "part", "filter_order", "step",
        total("k.failures & (own | earlier) = 0").alias("kept"),
        total(f"{fails} AND {free}").alias("removed"),
        total(f"{fails} AND k.failures & earlier > 0").alias("redundant"),
        total("k.failures = own").alias("unique_fails"),
        total(f"{fails} AND {free}", "k.good").alias("good_lost"),
        total(f"{fails} AND {free}", "k.toxic").alias("toxic_lost"),
        total(fails, f"k.n * {factorial(len(FILTERS))} div bit_count(k.failures)").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects of five document filters in all 120 orders, for each language."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return order_effects(failure_counts(documents, labels))
