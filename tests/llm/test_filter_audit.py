"""The audit of document filters against SQL and a step-by-step run of single orders."""

from __future__ import annotations

import duckdb
import pytest

from shelfrank.llm import filter_audit

LONG = " ".join(f"word{k}" for k in range(250))


@pytest.fixture(scope="module")
def tables(spark):
    """Null ids, texts and languages, repeated rows, ties, and columns with the names used inside."""
    texts = [None, "", LONG, LONG, LONG.upper(), LONG + " #", "one " * 300, "AB # AB", "ab\x0bcd ef", LONG, "x" * 200_000]
    rows = [(k, text, "en" if k % 3 else None, "h", k) for k, text in enumerate(texts)]
    rows += [rows[5], (None, LONG, "en", "h", 0), (None, "", "de", "h", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, hash string, part int")
    labels = spark.createDataFrame([(k, k % 2, int(k % 3 == 0)) for k in range(12)] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    return docs, labels


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_equals_sql(tables):
    docs, labels = tables
    con = duckdb.connect()
    con.register("documents", docs.toPandas().astype({"doc_id": "Int64"}))
    con.register("labels", labels.toPandas().astype({"doc_id": "Int64"}))
    assert rows_of(filter_audit.order_effects(filter_audit.failure_counts(docs, labels))) == sorted(con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_steps_add_up(tables):
    """Every order ends with the same documents, and removes or keeps each one once."""
    counts = filter_audit.failure_counts(*tables)
    total = {}
    for row in counts.collect():
        total[row["part"]] = total.get(row["part"], 0) + row["n"]
    orders = {}
    for row in filter_audit.order_effects(counts).collect():
        orders.setdefault((row["part"], row["filter_order"]), []).append(row)
    assert len(orders) == 120 * len(total)
    for (part, _), steps in orders.items():
        steps.sort(key=lambda r: r["step"])
        left = total[part]
        for row in steps:
            left -= row["removed"]
            assert row["kept"] == left
    assert len({(part, steps[-1]["kept"]) for (part, _), steps in orders.items()}) == len(total)


def test_whole_table_equals_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    assert rows_of(filter_audit.filter_interactions(spark, sf001)) == sorted(con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_no_documents(tables):
    docs, labels = tables
    assert filter_audit.order_effects(filter_audit.failure_counts(docs.limit(0), labels.limit(0))).count() == 0
