"""File and table schemas shared by readers, writers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns the ratings file must carry, matched by trimmed header name.
RATING_COLUMNS = ("user_id", "product_id", "rating")

# Raw review records as delivered in JSON Lines; unused fields are listed so a
# fixed schema never triggers inference.
REVIEW_JSON = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

ENTRY = T.StructType(
    [T.StructField("product_id", T.IntegerType()), T.StructField("score", T.DoubleType())]
)
ENTRY_LIST = T.ArrayType(ENTRY)

RANKED_ENTRY = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("score", T.FloatType()),
    ]
)

# A recommendation document as stored by the serving store or exported as JSON.
DOCUMENT_JSON = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("recommendations", ENTRY_LIST),
        T.StructField("generated_at", T.StringType()),
    ]
)

# Flat ranked recommendation rows.
RANKED = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("score", T.FloatType()),
    ]
)
