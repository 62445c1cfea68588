"""Series and model jobs over the unified bar table of both formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import series
from barcast.plans import bars as bar_tables
from barcast.plans.forecast import cleaned, forecast
from barcast.schemas import MEASURES


def time_position(spark: SparkSession, root: str) -> DataFrame:
    """Every bar's 0-based position in its feed by time, and the feed's bar count."""
    b = bar_tables.unified_bars_df(spark, root)
    return series.index_by_time(b).select("feed_id", "time_ms", "pos", "n_bars", "close")


def backfilled_bars(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned series of every feed: back-filled, trailing incomplete rows dropped."""
    c = cleaned(bar_tables.unified_bars_df(spark, root))
    return c.select("feed_id", "symbol", "time_ms", "time", "pos", "n", *MEASURES)


def _closes(spark: SparkSession, root: str) -> DataFrame:
    clean = cleaned(bar_tables.unified_bars_df(spark, root))
    return clean.select("feed_id", "time_ms", "pos", "n", "close")


def future_close_label(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned bar with the close 30 rows later in its feed."""
    return series.label_future(_closes(spark, root))


def training_pool(spark: SparkSession, root: str) -> DataFrame:
    """The labelled rows each feed's models may train on."""
    return series.training_pool(series.label_future(_closes(spark, root))).drop("n")


def scoring_window(spark: SparkSession, root: str) -> DataFrame:
    """The 30 pool rows per feed whose closes are scored (lagged alignment)."""
    latest = series.latest_rows(_closes(spark, root))
    return series.scoring_window(series.label_future(latest)).drop("n")


def evaluation_window(spark: SparkSession, root: str) -> DataFrame:
    """The 30 last labelled rows per feed, on which forecasts are reported."""
    latest = series.latest_rows(_closes(spark, root))
    return series.evaluation_window(series.label_future(latest)).drop("n")


def series_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five cleaned bars of every feed."""
    c = cleaned(bar_tables.unified_bars_df(spark, root))
    return series.head_rows(c, 5).select(
        "feed_id", "symbol", "time", "pos", *MEASURES
    )


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The 75/25 repeatable split of every feed's training pool."""
    return forecast(spark, root).pool.select(
        "feed_id", "time_ms", "pos", "close", "future", "is_test"
    )


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the least-squares line of the close 30 rows ahead on the close."""
    return forecast(spark, root).linear


def tree_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the leaves of the fully grown one-feature regression tree."""
    return forecast(spark, root).tree


def linear_validation(spark: SparkSession, root: str) -> DataFrame:
    """The line's forecasts and percentage errors on every feed's evaluation window."""
    return forecast(spark, root).validation("linear")


def tree_validation(spark: SparkSession, root: str) -> DataFrame:
    """The tree's forecasts and percentage errors on every feed's evaluation window."""
    return forecast(spark, root).validation("tree")


def aligned_linear_validation(spark: SparkSession, root: str) -> DataFrame:
    """The linear validation with every row scored on its own close."""
    return forecast(spark, root).validation("linear", "aligned")


def aligned_tree_validation(spark: SparkSession, root: str) -> DataFrame:
    """The tree validation with every row scored on its own close."""
    return forecast(spark, root).validation("tree", "aligned")


def linear_scoring_full(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled bar scored with its feed's line."""
    return forecast(spark, root).scoring_full("linear")


def tree_scoring_full(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled bar scored with its feed's tree."""
    return forecast(spark, root).scoring_full("tree")


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Both models measured on each feed's held-out test rows."""
    f = forecast(spark, root)
    out = None
    for m in ("linear", "tree"):
        rows = f.scoring_full(m).where("is_test")
        diff = F.col("future") - F.col("prediction")
        g = rows.groupBy("feed_id").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(diff)).alias("mae"),
            F.sqrt(F.avg(diff * diff)).alias("rmse"),
            F.avg(F.abs("error_pct")).alias("mape"),
        )
        g = g.select("feed_id", F.lit(m).alias("model"), F.col("n_test").cast("long"), "mae", "rmse", "mape")
        out = g if out is None else out.unionByName(g)
    return out


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, which model forecast its evaluation window better (mean |error_pct|)."""
    v = forecast(spark, root).validations()
    g = v.groupBy("feed_id", "symbol").agg(
        F.avg(F.when(F.col("model") == "linear", F.abs(F.col("error_pct").cast("double")))).alias("linear_mape"),
        F.avg(F.when(F.col("model") == "tree", F.abs(F.col("error_pct").cast("double")))).alias("tree_mape"),
    )
    better = (
        F.when(F.col("linear_mape").isNull() | F.col("tree_mape").isNull(), F.lit("tie"))
        .when(F.col("linear_mape") < F.col("tree_mape"), F.lit("linear"))
        .when(F.col("linear_mape") > F.col("tree_mape"), F.lit("tree"))
        .otherwise(F.lit("tie"))
    )
    return g.select("feed_id", "symbol", "linear_mape", "tree_mape", better.alias("better"))


def validation_shape_check(spark: SparkSession, root: str) -> DataFrame:
    """Shape of each validation output per feed and model: rows, columns, and whether
    the feed has the 30 rows it should (or none when it is too short)."""
    f = forecast(spark, root)
    h = f.settings.horizon
    feeds = f.clean.groupBy("feed_id").agg(F.max("n").alias("n"))
    v = f.validations().groupBy("model", "feed_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("error_pct").isNull()).alias("null_error"),
    )
    per_model = feeds.withColumn("model", F.explode(F.array(F.lit("linear"), F.lit("tree"))))
    out = per_model.join(v, ["model", "feed_id"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    ok = (rows == h) | ((rows == 0) & (F.col("n") < 3 * h))
    return out.select(
        "model",
        "feed_id",
        rows.alias("rows"),
        F.lit(5).alias("columns"),
        ok.alias("ok"),
        F.coalesce(F.col("null_error"), F.lit(0)).cast("long").alias("null_error"),
    )
