"""Column names, schemas and constants shared by every job."""

from pyspark.sql import types as T

# The six fields of a price bar, in the order the CSV files carry them (close is the
# second price).
BAR_FIELDS = ("time", "open", "close", "high", "low", "volume")
# The five measures of a bar.
MEASURES = ("open", "close", "high", "low", "volume")

MINUTE_MS = 60_000
DAY_MS = 86_400_000

# Forecast settings used by the validation jobs unless a caller overrides them.
DEFAULT_HORIZON = 30
DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.25

# Element of the ``results`` array of a JSON envelope document; fields are matched by name.
ENVELOPE_BAR = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
ENVELOPE = T.StructType([T.StructField("results", T.ArrayType(ENVELOPE_BAR))])

# Typed bar CSV as written by the JSON-to-CSV export and read by the typed scan.
TYPED_CSV = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

# A validation table: one row per series and evaluation bar.
VALIDATION = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("close", T.FloatType()),
        T.StructField("future", T.FloatType()),
        T.StructField("prediction", T.FloatType()),
        T.StructField("error_pct", T.FloatType()),
    ]
)
