"""Secrets in texts: fixed patterns, and a battery of randomness tests.

Keys and tokens are drawn at random, words are not.  Runs of key characters
are taken for hex, base 32, base 36 or base 64 by their alphabet, and three
tests look at each: whether all letters of the alphabet are about equally
frequent (chi-squared), whether codes change between low and high as often as
in random order (runs), and whether neighbours depend on each other (serial
correlation).  A string that all three let pass may still be an ordinary one.
How likely an ordinary string of its length is that even gives a p-value, and a
Benjamini-Hochberg step over all strings of like length keeps the share of
false findings small.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.llm.common import read_table, texts_of

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_VALUE = 12
# What may be a key without any hint around it; shorter strings carry too little evidence.
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}={0,2}"

# Digits of each alphabet and the chance that two letters of an ordinary string
# in it are equal; a string belongs to the first alphabet with all its letters.
ALPHABETS = {
    "hex": ("0123456789abcdef", 0.13),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz", 0.065),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.055),
}
HAS_ONLY = (("hex", "^(?:[0-9a-f]+|[0-9A-F]+)$"), ("base32", "^[A-Z2-7]+$"), ("base36", "^[0-9a-z]+$"))
# Standard deviations from the mean of random strings that each test lets pass.
MAX_DEVIATION = 4.0
FALSE_DISCOVERIES = 0.01

SPAN = "struct<start:bigint,end:bigint,value:string>"


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def total(column: Column) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda a, x: a + x)


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, value>>`` of a pattern's matches, leftmost and without overlap.

    Spark tells the matched strings but not their places: those follow from
    the lengths of the pieces between them, in code points.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def add(acc, x):
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), x["hit"].alias("value"))
        return F.struct(
            end.cast("bigint").alias("at"),
            F.when(x["hit"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(span))).alias("out"),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out"))
    # Most texts have no match; places are worked out for the others alone.
    return F.when(text.rlike(pattern), F.aggregate(both, start, add, lambda acc: acc["out"])).otherwise(none)


def deviation_and_p(value: Column) -> Column:
    """``struct<deviation, p>``: how far a string is from random, and how likely an ordinary one is that even.

    ``deviation`` is the largest of the three tests', in standard deviations.
    """
    body = F.regexp_replace(value, "=+$", "")
    alphabet = F.coalesce(*[F.when(body.rlike(only), F.lit(name)) for name, only in HAS_ONLY], F.lit("base64"))
    pick = lambda k: F.element_at(F.create_map(*[F.lit(x) for name, a in ALPHABETS.items() for x in (name, a[k])]), alphabet)
    written_alike = F.when(alphabet == "hex", F.lower(body)).otherwise(F.translate(body, "_-", "/+"))
    codes = let(F.struct(pick(0).alias("digits"), written_alike.alias("body")), lambda x: F.transform(
        F.split(x["body"], ""), lambda c: F.instr(x["digits"], c).cast("double")
    ))
    facts = F.struct(codes.alias("codes"), F.length(pick(0)).cast("double").alias("size"), pick(1).alias("equal"))

    def battery(x: Column) -> Column:
        codes, size, n = x["codes"], x["size"], F.size(x["codes"]).cast("double")
        middle, variance = (size + 1) / 2, (size * size - 1) / 12
        squares = total(F.transform(F.array_distinct(codes), lambda d: F.pow(F.size(F.filter(codes, lambda c: c == d)), F.lit(2.0))))
        chi = squares * size / n - n
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        crossings = total(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))
        runs = F.abs(crossings - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.abs(total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))) / (variance * F.sqrt(n - 1))
        # Letters of ordinary strings are uneven, so chi-squared grows with their length.
        excess = (n - 1) * (size * x["equal"] - 1)
        z = (chi - (size - 1) - excess) / F.sqrt(2 * (size - 1) + 4 * excess)
        return F.struct(
            F.greatest((chi - (size - 1)) / F.sqrt(2 * (size - 1)), runs, serial).alias("deviation"),
            # The normal distribution function, to about 0.0002.
            (1 / (1 + F.exp(-(0.07056 * z * z * z + 1.5976 * z)))).alias("p"),
        )

    return let(facts, battery)


def candidates(text: Column) -> Column:
    """Strings of key characters with letters and digits, each with its length class and tests."""
    mixed = F.filter(matches(text, CANDIDATE), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    return F.transform(mixed, lambda s: let(deviation_and_p(s["value"]), lambda t: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.least(F.floor(F.log2(F.length(s["value"]))), F.lit(12)).cast("int").alias("length_class"),
        t["deviation"].alias("deviation"), t["p"].alias("p"),
    )))


def p_limits(texts: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, float]:
    """The largest p-value that counts as a finding in each length class, by Benjamini and Hochberg.

    P-values are counted by their logarithm to one decimal, so the table of
    counts has a few hundred rows at any size of the corpus.
    """
    level = F.greatest(F.ceil(10 * F.log10(F.col("c.p"))), F.lit(-300)).cast("int")
    counts = (
        texts.select(F.explode(candidates(F.col("text"))).alias("c"))
        .groupBy(F.col("c.length_class").alias("length_class"), level.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    )
    whole = Window.partitionBy("length_class")
    return dict(
        tuple(r) for r in counts.withColumn("up_to", F.sum("n").over(whole.orderBy("level")))
        .withColumn("all", F.sum("n").over(whole))
        .withColumn("p", F.pow(F.lit(10.0), F.col("level") / 10))
        .where(F.col("p") <= false_discoveries * F.col("up_to") / F.col("all"))
        .groupBy("length_class").agg(F.max("p")).collect()
    )


def secret_spans(text: Column, limits: dict[int, float]) -> Column:
    """``array<struct<kind, start, end, value>>`` of a text's secrets, by start, then kind."""
    assigned = F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_VALUE)
    ranked = lambda spans, rank, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
    ))
    base = F.concat(
        ranked(assigned, 0, "assign"), ranked(matches(text, ACCESS), 1, "access"), ranked(matches(text, HEX), 2, "hex")
    )
    spans = base
    if limits:
        passes = lambda s: F.coalesce(*[F.when(s["length_class"] == k, s["p"] <= p) for k, p in limits.items()], F.lit(False))
        random = F.filter(candidates(text), lambda s: passes(s) & (s["deviation"] <= MAX_DEVIATION))
        spans = let(base, lambda b: F.concat(b, ranked(
            F.filter(random, lambda s: ~F.exists(b, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))), 3, "random"
        )))
    return F.transform(F.array_sort(spans), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")
    ))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` of every document; null and empty texts have no spans.

    Repeated rows and null ids keep one row each; other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    return texts.select(F.col("id").alias(id_col), secret_spans(F.col("text"), p_limits(texts)).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text") -> DataFrame:
    """All documents and columns, with ``mark`` for every secret in the text; null texts stay null."""
    limits = p_limits(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")))

    def cut(text: Column, spans: Column) -> Column:
        step = lambda acc, s: F.when(s["end"] <= acc["at"], acc).otherwise(F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < acc["at"], acc["out"]).otherwise(
                F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(mark))
            ).alias("out"),
        ))
        start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
        return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))

    spans = secret_spans(F.col(text_col), limits)
    clean = let(spans, lambda found: F.when(F.size(found) > 0, cut(F.col(text_col), found)).otherwise(F.col(text_col)))
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), clean))


def span_list(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
