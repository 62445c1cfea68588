"""Each feed's line kept current while bars arrive, without reading old bars again.

The labelled bars of a day are summed up in moments.  A batch of arrivals works out anew
only the days that it changes (``label_changes``), so only their moments are replaced; the
line follows from one row a day.  It trains on all labelled bars of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators.dated_fits import MOMENTS, merged_lines, step_moments
from barcast.plans.label_changes import LABELS, load_weeks
from barcast.runtime import path_exists
from barcast.schemas import DEFAULT_HORIZON


def refit_lines(spark: SparkSession, base: str, batch: int) -> DataFrame:
    """The line of every feed after ``batch``, which ``label_changes.apply_batch`` has applied
    under ``base``: feed_id, slope, intercept and n_train.

    Sums up the days that the batch changed under ``<base>/moments``; those of earlier
    batches must be there.  A batch that has its moments is not read again.
    """
    own = f"{base}/moments/batch={batch}"
    if not path_exists(spark, f"{own}/_SUCCESS"):
        labels = spark.read.schema(LABELS).parquet(f"{base}/labels/batch={batch}")
        step_moments(labels.withColumn("step", F.col("day").cast("int"))).write.mode("overwrite").parquet(own)
    held = spark.read.parquet(f"{base}/days/batch={batch}").select(
        "feed_id", F.col("day").cast("int").alias("step"), F.col("labels_batch").alias("batch")
    )
    moments = spark.read.schema(f"{MOMENTS}, batch int").parquet(f"{base}/moments")
    return merged_lines(moments.join(held, ["feed_id", "step", "batch"]))


def kept_lines(spark: SparkSession, root: str, base: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Load all arrivals week by week and fit every feed's line again after each.  Returns
    week (its Monday), feed_id, slope, intercept and n_train.  A run that was stopped goes on
    from the last week that it finished."""
    for batch in load_weeks(spark, root, base, horizon):
        if not path_exists(spark, f"{base}/lines/batch={batch}/_SUCCESS"):
            refit_lines(spark, base, batch).write.mode("overwrite").parquet(f"{base}/lines/batch={batch}")
    lines = spark.read.parquet(f"{base}/lines")
    return lines.select(F.expr("date_add(DATE'1970-01-01', batch)").alias("week"), "feed_id", "slope", "intercept", "n_train")
