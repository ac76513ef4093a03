"""Streaming ingest and upsert: restarts neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt

from shelfrank.operators.prepare import rating_matrix
from shelfrank.streaming import ingest
from tests.conftest import assert_same_rows

REVIEWS = "reviewer_id string, asin string, overall double, loaded_at timestamp_ntz"


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2014, 1, 1, 0, minute)


def test_review_ingest_survives_restart(spark, scratch):
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    first = spark.createDataFrame(
        [("A", "p1", 5.0, _t(5)), ("A", "p1", 5.0, _t(6)), ("B", "p1", None, _t(7)), ("B", "p2", 3.0, _t(8))],
        REVIEWS,
    )
    # A late copy of an earlier triple arrives in the second wave with an older loaded_at.
    second = spark.createDataFrame(
        [("A", "p1", 5.0, _t(1)), ("C", "p3", 4.0, _t(9)), ("B", "p2", 3.0, _t(10)), (None, "p9", 1.0, _t(11))],
        REVIEWS,
    )
    first.repartition(2).write.parquet(source)
    ingest.run_to_completion(ingest.start_review_ingest(spark, source, first.schema, table, ckpt))
    after_first = ingest.read_ingested_reviews(spark, table).count()
    assert after_first == 2
    second.repartition(2).write.mode("append").parquet(source)
    ingest.run_to_completion(ingest.start_review_ingest(spark, source, first.schema, table, ckpt))
    # A third start with nothing new commits no batch and changes nothing.
    ingest.run_to_completion(ingest.start_review_ingest(spark, source, first.schema, table, ckpt))
    assert ingest.compact_ingested_reviews(spark, table) is not None
    got = ingest.read_ingested_reviews(spark, table).collect()
    expected = ingest.review_triples(first.unionByName(second)).collect()
    assert_same_rows(got, expected)
    assert {(r.reviewer_id, r.first_loaded_at) for r in got if r.asin == "p1"} == {("A", _t(1))}


def test_rating_upsert_equals_full_rebuild(spark, scratch):
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    schema = "user_id string, product_id string, rating string, source string"
    wave1 = spark.createDataFrame(
        [("1", "9", "5", "a"), ("1", "9", "4", "a"), (" 2", "9", "x", "a"), ("3", "7", "2", None)], schema
    )
    wave2 = spark.createDataFrame([("1", "9", "1", "b"), ("001", "9", "5", "b"), ("3", "8", "NaN", "b")], schema)
    wave1.write.parquet(source)
    ingest.run_to_completion(ingest.start_rating_upsert(spark, source, wave1.schema, table, ckpt))
    wave2.write.mode("append").parquet(source)
    ingest.run_to_completion(ingest.start_rating_upsert(spark, source, wave1.schema, table, ckpt))
    got = ingest.read_rating_matrix(spark, table)
    rebuilt = rating_matrix(wave1.unionByName(wave2))
    assert_same_rows(got.select("user_id", "product_id", "rating").collect(), rebuilt.collect())
    counts = {(r.user_id, r.product_id): r.n_rows for r in got.collect()}
    assert counts == {(1, 9): 4, (3, 7): 1}
    # Compact, then keep streaming: the snapshot plus later batches still equal a rebuild.
    assert ingest.compact_rating_matrix(spark, table) is not None
    wave3 = spark.createDataFrame([("3", "7", "4", "c"), ("8", "8", "1", "c")], schema)
    wave3.write.mode("append").parquet(source)
    ingest.run_to_completion(ingest.start_rating_upsert(spark, source, wave1.schema, table, ckpt))
    got = ingest.read_rating_matrix(spark, table)
    rebuilt = rating_matrix(wave1.unionByName(wave2).unionByName(wave3))
    assert_same_rows(got.select("user_id", "product_id", "rating").collect(), rebuilt.collect())
    assert {(r.user_id, r.product_id): r.n_rows for r in got.collect()}[(3, 7)] == 2


def test_replayed_batch_counts_once(spark, scratch):
    table = f"{scratch}/table"
    writer = ingest._batch_writer(table)
    batch = spark.createDataFrame([(1, 2, 6.0, 2)], "user_id int, product_id int, rating_sum double, n_rows long")
    writer(batch, 0)
    writer(batch, 0)  # the same batch replayed after a crash
    rows = ingest.read_rating_matrix(spark, table).collect()
    assert [(r.user_id, r.product_id, r.rating, r.n_rows) for r in rows] == [(1, 2, 3.0, 2)]
    assert ingest.compact_rating_matrix(spark, table) == ingest.compact_rating_matrix(spark, table)


def test_old_files_are_read(spark, scratch):
    import glob
    import os
    import time

    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    schema = "user_id string, product_id string, rating string, source string"
    spark.createDataFrame([("1", "1", "5", "a")], schema).coalesce(1).write.parquet(source)
    ingest.run_to_completion(ingest.start_rating_upsert(spark, source, schema, table, ckpt))
    known = set(glob.glob(f"{source}/*.parquet"))
    spark.createDataFrame([("2", "2", "4", "a")], schema).coalesce(1).write.mode("append").parquet(source)
    month_ago = time.time() - 30 * 86_400
    for path in set(glob.glob(f"{source}/*.parquet")) - known:
        os.utime(path, (month_ago, month_ago))
    ingest.run_to_completion(ingest.start_rating_upsert(spark, source, schema, table, ckpt))
    assert {(r.user_id, r.product_id) for r in ingest.read_rating_matrix(spark, table).collect()} == {(1, 1), (2, 2)}
