"""Forecast validation: clean, label, split, fit both models and score, for every
series at once.

For a series with cleaned closes c[0..n-1] and horizon H:

- labelled rows are positions 0..n-H-1, with future = c[i+H];
- the training pool is positions 0..n-2H-1, split 75/25 into train and test;
- the scoring window is positions n-3H..n-2H-1 and the evaluation window n-2H..n-H-1;
- with the *lagged* alignment, evaluation row i is scored on c[i-H] (the
  matching scoring-window close) and judged against c[i+H]; the *aligned* form scores
  c[i] itself.

A series needs n >= 3H rows; a shorter one gives no rows and does not stop the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numeric import epoch_ms_to_timestamp, percent_error
from barcast.operators import binned_tree, models, series, split
from barcast.plans import bars as bar_tables
from barcast.runtime import cut_lineage, stored
from barcast.schemas import DEFAULT_HORIZON, DEFAULT_SEED, DEFAULT_TEST_FRACTION, MEASURES

KEY = ("feed_id",)
MODELS = ("linear", "tree")
OUTPUT_COLUMNS = ("feed_id", "symbol", "time", "close", "future", "prediction", "error_pct")


@dataclass(frozen=True)
class ForecastSettings:
    horizon: int = DEFAULT_HORIZON
    seed: int = DEFAULT_SEED
    test_fraction: float = DEFAULT_TEST_FRACTION
    alignment: str = "lagged"
    # Column whose value names the series in the split hash text.
    split_on: str = "feed_id"


class Forecast:
    """The stages of one forecast run over a cleaned bar table, built lazily.

    ``clean`` must hold the key columns, symbol, time_ms, pos, n and close (the output
    of ``series.backfill``).  The labelled table and the split pool are materialised
    once (``stored``) because every model and report reads them.
    """

    def __init__(
        self, clean: DataFrame, settings: ForecastSettings = ForecastSettings(),
        key: Sequence[str] = KEY,
    ):
        self.settings = settings
        self.key = list(key)
        self.clean = clean
        self._labelled = None
        self._pool = None
        self._linear = None
        self._tree = None

    @classmethod
    def of_labelled(cls, labelled: DataFrame, settings: ForecastSettings = ForecastSettings(), key: Sequence[str] = KEY) -> Forecast:
        """A run over bars that are stored with their labels, as ``series.label_future`` gives them."""
        run = cls(labelled, settings, key)
        run._labelled = labelled
        return run

    @property
    def labelled(self) -> DataFrame:
        if self._labelled is None:
            cols = [*self.key, "symbol", "time_ms", "pos", "n", "close"]
            narrow = self.clean.select(*cols)
            self._labelled = stored(
                series.label_future(narrow, self.settings.horizon, self.key)
            )
        return self._labelled

    @property
    def pool(self) -> DataFrame:
        """Training pool rows with ``is_test``."""
        if self._pool is None:
            pool = series.training_pool(self.labelled, self.settings.horizon)
            self._pool = split.assign_test(
                pool, self.settings.seed, self.settings.test_fraction, self.key,
                series=self.settings.split_on,
            )
        return self._pool

    @property
    def train(self) -> DataFrame:
        return self.pool.where(~F.col("is_test"))

    @property
    def linear(self) -> DataFrame:
        if self._linear is None:
            self._linear = models.fit_linear(self.train, self.key)
        return self._linear

    @property
    def tree(self) -> DataFrame:
        if self._tree is None:
            self._tree = models.fit_tree(self.train, self.key)
        return self._tree

    @property
    def binned_tree(self):
        if getattr(self, "_binned", None) is None:
            self._binned = binned_tree.fit_binned_tree(self.train, self.key)
        return self._binned

    def predict(self, rows: DataFrame, model: str, x: str = "close") -> DataFrame:
        if model == "binned_tree":
            edges, tree = self.binned_tree
            return binned_tree.predict_binned_tree(rows, edges, tree, self.key, x)
        if model == "linear":
            return models.predict_linear(rows, self.linear, self.key, x)
        if model == "tree":
            return models.predict_tree(rows, self.tree, self.key, x)
        raise ValueError(f"unknown model {model!r}")

    def scored_window(self, alignment: str | None = None) -> DataFrame:
        """Evaluation rows with the feature ``x`` they are scored on."""
        alignment = alignment or self.settings.alignment
        h = self.settings.horizon
        evaluation = series.evaluation_window(self.labelled, h)
        if alignment == "aligned":
            return evaluation.withColumn("x", F.col("close"))
        if alignment != "lagged":
            raise ValueError(f"unknown alignment {alignment!r}")
        scoring = series.scoring_window(self.labelled, h).select(
            *self.key, (F.col("pos") + h).alias("pos"), F.col("close").alias("x")
        )
        return evaluation.join(scoring, [*self.key, "pos"])

    def validation(self, model: str, alignment: str | None = None) -> DataFrame:
        """The validation table of one model: key, symbol, time, close, future,
        prediction, error_pct, the four measures rounded to 32-bit floats."""
        return self._validated(self.scored_window(alignment), model)

    def _validated(self, window: DataFrame, model: str) -> DataFrame:
        scored = self.predict(window, model, x="x")
        return scored.select(
            *self.key,
            "symbol",
            epoch_ms_to_timestamp(F.col("time_ms")).alias("time"),
            F.col("close").cast("float").alias("close"),
            F.col("future").cast("float").alias("future"),
            F.col("prediction").cast("float").alias("prediction"),
            percent_error(F.col("future"), F.col("prediction")).cast("float").alias("error_pct"),
        )

    def validations(self, alignment: str | None = None) -> DataFrame:
        """Both models' validation tables with a ``model`` column."""
        # A few rows per series, for which no model has to read all labelled rows again.
        out, window = None, cut_lineage(self.scored_window(alignment))
        for m in MODELS:
            v = self._validated(window, m).withColumn("model", F.lit(m))
            out = v if out is None else out.unionByName(v)
        return out.select("model", *[c for c in out.columns if c != "model"])

    def scoring_full(self, model: str) -> DataFrame:
        """Every labelled row scored on its own close, with pool and test flags."""
        pool = self.pool.withColumn("in_pool", F.lit(True))
        others = series.outside_pool(self.labelled, self.settings.horizon)
        others = others.withColumns({"in_pool": F.lit(False), "is_test": F.lit(False)})
        scored = self.predict(pool.unionByName(others), model)
        return scored.select(
            *self.key,
            "time_ms",
            "close",
            "future",
            "prediction",
            percent_error(F.col("future"), F.col("prediction")).alias("error_pct"),
            "in_pool",
            "is_test",
        )


def cleaned(bars: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The cleaned series of a bar table (back-filled, trailing run dropped)."""
    return series.backfill(bars, key, MEASURES)


def forecast(spark: SparkSession, root: str, settings: ForecastSettings = ForecastSettings(),
             source: str = "all") -> Forecast:
    """A forecast run over the bars of ``source``: 'all', 'csv' or 'json'."""
    if source == "csv":
        b = bar_tables.curated_bars_df(spark, root)
    elif source == "json":
        b = bar_tables.envelope_bars_df(spark, root)
    else:
        b = bar_tables.unified_bars_df(spark, root)
    return Forecast(cleaned(b), settings)
