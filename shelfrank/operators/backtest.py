"""Replay of history: what would the model have predicted for each year, knowing only the years before?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import RecommenderConfig
from shelfrank.operators.model import FactorModel, fit_als, predict
from shelfrank.operators.prepare import apply_codes, encode_ids, support_filter
from shelfrank.operators.skew import salted_join
from shelfrank.session import cut_lineage

PAIR = ["reviewer_id", "asin"]
RESULT = "year int, n_train bigint, n_test bigint, n_scored bigint, rmse_model double, rmse_baseline double"


def dated_triples(reviews: DataFrame) -> DataFrame:
    """Distinct complete ``(reviewer_id, asin, overall, year)``; the year is that of the review in UTC."""
    overall = F.nanvl(F.col("overall").cast("double"), F.lit(None).cast("double"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("unix_review_time") / 86400).cast("int"))
    return reviews.select(*PAIR, overall.alias("overall"), F.year(day).alias("year")).dropna().distinct()


def replay_year(triples: DataFrame, year: int, config: RecommenderConfig = RecommenderConfig()) -> tuple:
    """One row of ``RESULT``: train on what lies before ``year`` and predict its new pairs."""
    mean = lambda df: df.groupBy(*PAIR).agg(F.avg("overall").alias("overall"))
    earlier = triples.where(F.col("year") < year).select(*PAIR, "overall")
    train = cut_lineage(mean(support_filter(cut_lineage(earlier.distinct()))))
    test = cut_lineage(mean(triples.where(F.col("year") == year)).join(earlier.select(*PAIR), PAIR, "left_anti"))
    n_train, n_test = train.count(), test.count()
    if n_train == 0:
        return year, 0, n_test, 0, None, None
    # Codes come from the training pairs alone, so that later reviews have no influence on the model.
    codes = [cut_lineage(side) for side in encode_ids(train)]
    coded = cut_lineage(apply_codes(train, *codes))
    model = FactorModel.from_als(
        fit_als(coded, config.rank, config.max_iter, config.reg_param, config.nonnegative, config.seed)
    )
    averages = coded.groupBy("product_id").agg(F.avg("rating").alias("average"))
    scored = salted_join(predict(apply_codes(test, *codes), model), averages, ["product_id"])
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - F.col(guess), 2)))
    n_scored, *errors = scored.agg(F.count(F.lit(1)), error("prediction"), error("average")).first()
    return year, n_train, n_test, n_scored, *errors


def backtest_by_year(reviews: DataFrame, config: RecommenderConfig = RecommenderConfig(), parallelism: int = 3) -> DataFrame:
    """Error of the model and of plain product averages for every year but the first.

    ``n_train`` and ``n_test`` count pairs; a pair reviewed in an earlier year
    isn't tested, and one whose reviewer or product is new isn't scored.
    ``parallelism`` years are worked on at a time.
    """
    triples = cut_lineage(dated_triples(reviews))
    years = sorted(row["year"] for row in triples.select("year").distinct().collect())
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(lambda year: replay_year(triples, year, config), years[1:]))
    return reviews.sparkSession.createDataFrame(rows, RESULT)
