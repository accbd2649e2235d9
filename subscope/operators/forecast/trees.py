"""Tree-ensemble revenue forecasts on calendar features, fitted with MLlib.

The training tables hold one row per observed day (or per event time and
type), so they are cached once and every model reads the cached copy.  The
per-type boosted models are independent and are fitted concurrently from
driver threads, each fit being an ordinary distributed MLlib job.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from subscope.functions import PAID_TYPES
from subscope.session import materialize

BOOSTED_TREES = 200
BOOSTED_STEP = 0.1
BOOSTED_DEPTH = 3
FOREST_TREES = 200
SEED = 42
MIN_BOOSTED_DAYS = 5
MIN_FOREST_GROUPS = 10
# MLlib keeps a four-byte count for every tree beside each training row, so this many counts are 80 MB.
FOREST_COUNTS_PER_TASK = 20_000_000
FEATURES = ("weekday", "day_of_month", "month", "position")


def _long_with_total(parts: DataFrame) -> DataFrame:
    sums = parts.groupingSets([["day", "series"], ["day"]], "day", "series").agg(F.sum("forecast").alias("forecast"))
    return sums.select(F.coalesce("series", F.lit("total")).alias("series"), "day", "forecast")


def boosted_revenue_forecast(features: DataFrame, trees: int = BOOSTED_TREES) -> DataFrame:
    """One gradient-boosted regressor per paid type on weekday, day of month, month and position.

    Predicts the future rows of ``features``; fewer than 5 history rows give no rows.
    """
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    # One row per observed day: the table is bounded by the calendar, not by the
    # number of events, so a single cached partition keeps the 200 boosting
    # rounds free of per-task scheduling overhead.
    history = assembled.where(~F.col("is_future")).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    future = assembled.where(F.col("is_future")).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    spark = features.sparkSession
    empty = spark.createDataFrame([], "series string, day date, forecast double")
    if history.count() < MIN_BOOSTED_DAYS:
        return empty

    def fit(series: str) -> DataFrame:
        model = GBTRegressor(
            featuresCol="features", labelCol=series, maxIter=trees, stepSize=BOOSTED_STEP,
            maxDepth=BOOSTED_DEPTH, seed=SEED,
        ).fit(history)
        return model.transform(future).select(
            F.lit(series).alias("series"), "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast")
        )

    with ThreadPoolExecutor(max_workers=len(PAID_TYPES)) as pool:
        parts = list(pool.map(fit, PAID_TYPES))
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return _long_with_total(combined)


def forest_revenue_forecast(groups: DataFrame, horizon: int = 30, trees: int = FOREST_TREES) -> DataFrame:
    """One random forest over year, month, day, weekday, elapsed days and one-hot type.

    ``groups`` has the summed value of each event time and paid type.  Scores every
    type on each of the ``horizon`` dates after the last event date; one without groups
    has forecast 0.  Fewer than 10 groups give no rows.  More groups are learned from in
    more tasks, not in larger ones.
    """
    spark = groups.sparkSession
    empty = spark.createDataFrame([], "series string, day date, forecast double")
    groups = materialize(groups)
    count = groups.count()
    if count < MIN_FOREST_GROUPS:
        return empty
    first = groups.select(F.min(F.to_date("event_ts"))).scalar()
    last = groups.select(F.max(F.to_date("event_ts"))).scalar()

    def calendar(ts):
        d = F.to_date(ts)
        return {
            "year": F.year(d).cast("double"), "month": F.month(d).cast("double"),
            "dom": F.dayofmonth(d).cast("double"), "weekday": F.weekday(d).cast("double"),
            "elapsed": F.datediff(d, first).cast("double"),
        }

    train = groups.withColumns(calendar(F.col("event_ts")))
    tasks = math.ceil(count * trees / FOREST_COUNTS_PER_TASK)
    if tasks > 1:
        train = train.repartition(max(tasks, spark.sparkContext.defaultParallelism))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_index", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="type_index", outputCol="type_vec", dropLast=False),
        VectorAssembler(inputCols=["year", "month", "dom", "weekday", "elapsed", "type_vec"], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="value", numTrees=trees, seed=SEED),
    ])
    model = pipeline.fit(train)
    types = groups.select("type").distinct()
    grid = types.select("type", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day"))
    scored = model.transform(grid.withColumns(calendar(F.col("day").cast("timestamp_ntz"))))
    parts = scored.select(
        F.col("type").alias("series"), "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast")
    )
    others = grid.select("day").distinct().select(F.explode(F.array(*map(F.lit, PAID_TYPES))).alias("series"), "day")
    zeros = others.join(parts.select("series").distinct(), "series", "left_anti").withColumn("forecast", F.lit(0.0))
    return _long_with_total(parts.unionByName(zeros))
