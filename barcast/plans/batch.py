"""Scheduled forecast run over every feed of both formats, safe to restart.

Layout under the output root:

- ``parts/run=<id>/model=<m>/symbol=<s>/``: validation rows written by one run;
- ``_completed/``: one row per feed and run that completed it, with a fingerprint of the
  bars and settings it was computed from.

A run computes the feeds whose fingerprint has no record yet: new feeds, feeds with new or
corrected bars, and all feeds if the settings change.  It takes them in groups.  The rows
of a group are written to its own ``parts`` folder, checked (30 rows per feed and model,
or none for a short feed) and then recorded.  Readers take a feed's rows from the last run
that completed it, so a stopped run leaves nothing half visible, a restart redoes at most
one group, and a run over unchanged input writes nothing.

Command line::

    python -m barcast.plans.batch --input ROOT --output OUT [--horizon 30] [--seed 42]
        [--alignment lagged]
"""

from __future__ import annotations

import argparse
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.plans import bars as bar_tables
from barcast.plans.forecast import MODELS, Forecast, ForecastSettings, cleaned
from barcast.plans.pipelines import VALIDATION_COLUMNS, OutputCheckFailed
from barcast.runtime import cut_lineage, join_small, path_exists
from barcast.schemas import MEASURES, VALIDATION

COMPLETED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)

# Feeds that are computed, written and recorded together.
FEEDS_PER_GROUP = 1000


def _completed(spark: SparkSession, out: str) -> DataFrame:
    """The last record of each feed."""
    if not path_exists(spark, f"{out}/_completed"):
        return spark.createDataFrame([], COMPLETED)
    records = spark.read.schema(COMPLETED).parquet(f"{out}/_completed")
    last = F.max_by(F.struct(*records.columns), "completed_at").alias("last")
    return records.groupBy("feed_id").agg(last).select("last.*")


def _fingerprints(bars: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Per feed a digest of its bars and of what is computed from them."""
    values = F.xxhash64("time_ms", *MEASURES)
    return bars.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(values).alias("x")).select(
        "feed_id", F.concat_ws(":", "n", F.hex("x"), F.lit(repr(settings))).alias("fingerprint")
    )


def read_output(spark: SparkSession, out: str) -> DataFrame:
    """The committed rows: each feed's rows from the run that completed it."""
    schema = T.StructType([*VALIDATION.fields, T.StructField("run", T.StringType())])
    done = _completed(spark, out).select("feed_id", "run")
    if not path_exists(spark, f"{out}/parts"):
        return spark.createDataFrame([], VALIDATION)
    parts = spark.read.schema(schema).parquet(f"{out}/parts")
    return join_small(parts, done, ["feed_id", "run"]).select(*VALIDATION_COLUMNS)


def run(
    spark: SparkSession, root: str, out: str, settings: ForecastSettings = ForecastSettings(),
    feeds: list[int] | None = None,
) -> str | None:
    """One run: compute and commit every feed that is new or changed (or only ``feeds``).
    Returns the run id, or None when there was nothing to do."""
    bars = bar_tables.unified_bars_df(spark, root)
    if feeds is not None:
        bars = bars.where(F.col("feed_id").isin(list(feeds)))
    done = _completed(spark, out).select("feed_id", "fingerprint")
    pending = cut_lineage(_fingerprints(bars, settings).join(done, ["feed_id", "fingerprint"], "left_anti"))
    groups = math.ceil(pending.count() / FEEDS_PER_GROUP)
    run_id = uuid.uuid4().hex
    for group in range(groups):
        own = pending.where(F.pmod(F.xxhash64("feed_id"), F.lit(groups)) == group)
        _run_group(spark, bars, own, out, f"{run_id}-{group}", settings)
    return run_id if groups else None


def _run_group(
    spark: SparkSession, bars: DataFrame, pending: DataFrame, out: str, run_id: str, settings: ForecastSettings
) -> None:
    todo = join_small(bars, pending.select("feed_id"), "feed_id")
    clean = cut_lineage(cleaned(todo))
    v = Forecast(clean, settings).validations().select(*VALIDATION_COLUMNS)
    v.withColumn("run", F.lit(run_id)).write.mode("append").partitionBy(
        "run", "model", "symbol"
    ).parquet(f"{out}/parts")
    path = f"{out}/parts/run={run_id}"
    written = spark.read.schema(VALIDATION).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], VALIDATION)
    counts = written.groupBy("feed_id").pivot("model", list(MODELS)).count().na.fill(0)
    # Feeds without rows count too: only a short one may have none.
    sizes = clean.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n"))
    counts = pending.join(sizes, "feed_id", "left").join(counts, "feed_id", "left").na.fill(0)
    wanted = F.when(F.col("n") >= 3 * settings.horizon, settings.horizon).otherwise(0)
    wrong = counts.where(F.greatest(*[F.abs(F.col(m) - wanted) for m in MODELS]) > 0).limit(5).collect()
    if wrong:
        raise OutputCheckFailed(f"feeds without {settings.horizon} rows per model: {wrong}")
    rows = sum((F.col(m) for m in MODELS), F.lit(0)).cast("long")
    record = counts.select(
        "feed_id", F.lit(run_id).alias("run"), rows.alias("rows"), "fingerprint", F.current_timestamp().alias("completed_at")
    )
    record.coalesce(1).write.mode("append").parquet(f"{out}/_completed")


def forecast_batch_run(
    spark: SparkSession, root: str, out: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Run (or resume) the batch and return the committed rows."""
    run(spark, root, out, settings)
    return read_output(spark, out)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--input", required=True, help="folder holding the input tables")
    p.add_argument("--output", required=True, help="output root")
    p.add_argument("--horizon", type=int, default=30)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--alignment", choices=("lagged", "aligned"), default="lagged")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("barcast-forecast-batch").getOrCreate()
    settings = ForecastSettings(horizon=args.horizon, seed=args.seed, alignment=args.alignment)
    run_id = run(spark, args.input, args.output, settings)
    print(f"run {run_id or 'skipped: no feed is new or changed'}")


if __name__ == "__main__":
    main()
