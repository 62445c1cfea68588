"""Forecasts of the closes that have not happened yet.

The validation tables judge a model on bars whose future is known.  Here the forecasters
are compared on the latest labelled bars, trained only on what was known before those
began, then fitted on everything and applied to the last bars of each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import epoch_ms_to_timestamp
from barcast.operators import models, series
from barcast.plans import bars as bar_tables
from barcast.plans.forecast import ForecastSettings, cleaned
from barcast.runtime import cut_lineage, join_small

# In the order in which equal test errors are decided: the simplest forecaster first.
FORECASTERS = ("no_change", "linear", "tree")


def _predict(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` once per forecaster, each fitted on ``train`` and applied to the row's close."""
    predicted = {
        "no_change": rows.withColumn("prediction", F.col("close")),
        "linear": models.predict_linear(rows, models.fit_linear(train)),
        "tree": models.predict_tree(rows, models.fit_tree(train)),
    }
    out = None
    for name in FORECASTERS:
        part = predicted[name].withColumn("model", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def split_by_time(labelled: DataFrame, settings: ForecastSettings = ForecastSettings()) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of every series, the test rows being the last ``test_fraction`` of
    the labelled ones.  A row trains only if its future bar comes before the first of them,
    so no test price is known in training."""
    known = F.col("n") - settings.horizon
    first_test = known - F.ceil(known * F.lit(settings.test_fraction))
    return labelled.where(F.col("pos") + settings.horizon < first_test), labelled.where(F.col("pos") >= first_test)


def next_closes(clean: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """The next ``horizon`` closes of every series of at least three horizons, by each
    forecaster, with its mean absolute error on the test rows; ``chosen`` marks the
    series' best one.  Train and test rows are those of ``split_by_time``."""
    h = settings.horizon
    rows = clean.where(F.col("n") >= 3 * h).select("feed_id", "symbol", "time_ms", "pos", "n", "close")
    labelled = cut_lineage(series.label_future(rows, h))
    train, test = split_by_time(labelled, settings)
    tested = _predict(test, train)
    errors = tested.groupBy("feed_id", "model").agg(F.avg(F.abs(F.col("future") - F.col("prediction"))).alias("test_mae"))
    preference = F.array_position(F.array(*[F.lit(m) for m in FORECASTERS]), F.col("model"))
    best_first = Window.partitionBy("feed_id").orderBy("test_mae", preference)
    errors = errors.withColumn("chosen", F.row_number().over(best_first) == 1)
    latest = _predict(rows.where(F.col("pos") >= F.col("n") - h), labelled)
    return join_small(latest, errors, ["feed_id", "model"]).select(
        "model", "feed_id", "symbol",
        (F.col("pos") - F.col("n") + h + 1).cast("int").alias("step"),
        epoch_ms_to_timestamp(F.col("time_ms")).alias("base_time"),
        F.col("close").alias("base_close"),
        "prediction", "test_mae", "chosen",
    )


def write_next_closes(
    spark: SparkSession, root: str, out: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast the next closes of every feed, write them as Parquet to ``out`` (which must
    not exist) and return the written rows."""
    next_closes(cleaned(bar_tables.unified_bars_df(spark, root)), settings).write.parquet(out)
    return spark.read.parquet(out)
