"""Whether acting on the forecasts would have paid, on bars later than the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numeric import epoch_ms_to_timestamp
from barcast.operators import models, series
from barcast.operators.trades import open_trades
from barcast.plans.bars import unified_bars_df
from barcast.plans.forecast import ForecastSettings, cleaned
from barcast.plans.next_closes import split_by_time
from barcast.runtime import cut_lineage

KEY = ["model", "feed_id"]
# A forecast must exceed the close by more than this share of it to count as a rise.
LEAST_RISE = 1e-9


def scored_test_rows(clean: DataFrame, settings: ForecastSettings = ForecastSettings()) -> DataFrame:
    """The test rows of every series of at least three horizons, once per model, with the
    model's ``prediction`` and the time and close of the bar a horizon later."""
    h = settings.horizon
    bars = clean.where(F.col("n") >= 3 * h).select("feed_id", "time_ms", "pos", "n", "close", F.struct("time_ms", "close").alias("bar"))
    labelled = series.label_future(bars, h, value="bar", label="later").select(
        "feed_id", "time_ms", "pos", "n", "close", F.col("later.close").alias("future"), F.col("later.time_ms").alias("future_ms")
    )
    train, test = split_by_time(cut_lineage(labelled), settings)
    line = models.predict_linear(test, models.fit_linear(train)).withColumn("model", F.lit("linear"))
    return line.unionByName(models.predict_tree(test, models.fit_tree(train)).withColumn("model", F.lit("tree")))


def simulate_trades(scored: DataFrame, horizon: int) -> DataFrame:
    """Buy where a rise is forecast, sell a horizon later, one position at a time and without
    fees: one row per trade."""
    rise = (F.col("close") > 0) & (F.col("prediction") - F.col("close") > F.col("close") * LEAST_RISE)
    opened = open_trades(scored.where(rise).select(*KEY, "pos"), horizon, KEY)
    return scored.join(opened, [*KEY, "pos"]).select(
        *KEY, "trade", epoch_ms_to_timestamp(F.col("time_ms")).alias("buy_time"), F.col("close").alias("buy_close"),
        epoch_ms_to_timestamp(F.col("future_ms")).alias("sell_time"), F.col("future").alias("sell_close"),
        ((F.col("future") - F.col("close")) / F.col("close") * 100).alias("gain_pct"),
    )


def summarise_trades(scored: DataFrame, trades: DataFrame) -> DataFrame:
    """Per model and feed: the number of trades, what they gain when each is made with the
    proceeds of the one before, and the gain of holding from the first test row to the last
    sale that was possible (null if the first close is 0)."""
    first, last = F.min_by("close", "pos"), F.max_by("future", "pos")
    held = scored.groupBy(*KEY).agg((F.try_divide(last - first, first) * 100).alias("holding_gain_pct"))
    made = trades.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("trades"), ((F.product(F.col("sell_close") / F.col("buy_close")) - 1) * 100).alias("compounded_gain_pct")
    )
    return held.join(made, KEY, "left").fillna(0, ["trades", "compounded_gain_pct"])


def forecast_trading_backtest(
    spark: SparkSession, root: str, out: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Trade every feed's test rows by both models' forecasts.  Writes the trades to
    ``<out>/trades`` and a summary per model and feed to ``<out>/summary``; returns the trades."""
    scored = cut_lineage(scored_test_rows(cleaned(unified_bars_df(spark, root)), settings))
    simulate_trades(scored, settings.horizon).write.parquet(f"{out}/trades")
    trades = spark.read.parquet(f"{out}/trades")
    summarise_trades(scored, trades).write.parquet(f"{out}/summary")
    return trades
