"""How often the models must be fitted again, judged by the errors of each cadence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import series
from barcast.operators.curation import day_bucket
from barcast.operators.dated_fits import lines_at, predict_tree_at, step_moments
from barcast.plans.bars import unified_bars_df
from barcast.plans.forecast import cleaned
from barcast.runtime import cut_lineage, join_small
from barcast.schemas import DEFAULT_HORIZON

REFIT_DAYS = (1, 7, 30)


def refit_errors(clean: DataFrame, cadences: Sequence[int] = REFIT_DAYS, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Errors of both models per feed when they are fitted again every so many days.

    A feed's first fit is at the first UTC midnight with three horizons of cleaned bars
    before it.  Each fit trains on all rows whose future bar comes before it, and every later
    row is scored on its own close by the latest fit, so all cadences score the same rows.
    A feed without rows after its first fit is left out.
    """
    starts = clean.where(F.col("pos") == 3 * horizon - 1).select("feed_id", (day_bucket(F.col("time_ms")) + 1).alias("start"))
    bars = clean.select("feed_id", "time_ms", "pos", "n", "close", F.struct("time_ms", "close").alias("bar"))
    labelled = join_small(series.label_future(bars, horizon, value="bar", label="later"), starts, "feed_id")
    # Days and steps count from the first fit; a row is known from the midnight after its future bar.
    step = F.greatest(day_bucket(F.col("later.time_ms")) + 1 - F.col("start"), F.lit(0))
    rows = cut_lineage(labelled.select(
        "feed_id", "close", F.col("later.close").alias("future"), step.cast("int").alias("step"),
        (day_bucket(F.col("time_ms")) - F.col("start")).cast("int").alias("day"),
    ))
    cadence = F.explode(F.array(*[F.lit(c) for c in cadences])).alias("refit_days")
    scored = rows.where("day >= 0").select("feed_id", "close", "future", "day", cadence)
    scored = scored.withColumn("fit", F.col("day") - F.col("day") % F.col("refit_days"))
    lines = lines_at(step_moments(rows), scored.select("feed_id", F.col("fit").alias("step")))
    by_line = join_small(scored, lines.withColumnRenamed("step", "fit"), ["feed_id", "fit"])
    predicted = {
        "linear": by_line.withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("close")),
        "tree": predict_tree_at(scored, rows),
    }
    error, out = F.abs(F.col("future") - F.col("prediction")), None
    for model, found in predicted.items():
        errors = found.groupBy("feed_id", F.lit(model).alias("model"), "refit_days").agg(
            F.count_distinct("fit").alias("refits"), F.count(F.lit(1)).alias("n_scored"), F.avg(error).alias("mae"),
            F.avg(F.try_divide(error, F.abs("future")) * 100).alias("mape"),
        )
        out = errors if out is None else out.unionByName(errors)
    return out


def refit_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Forecast errors of every feed when its models are renewed each day, week or 30 days."""
    return refit_errors(cleaned(unified_bars_df(spark, root)))
