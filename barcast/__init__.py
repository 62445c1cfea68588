"""barcast: price-bar ingestion, cleaning and per-series forecasting on Spark.

The package turns raw minute bars from CSV lines and JSON envelope documents into one
typed, de-duplicated bar table, cleans each series (back-fill, trailing drop), labels
every bar with the close a fixed number of rows later, fits a least-squares line and an
exact one-feature regression tree per series, and reports forecasts with their
percentage errors.  Every step is a DataFrame transformation that runs for any number
of series at once; no table passes through the driver.

Layout:

- ``functions``  column expressions: text parsing, float rounding, errors, time.
- ``sources``    table readers, CSV and JSON envelope scans, Parquet and CSV sinks.
- ``operators``  DataFrame -> DataFrame steps: curation, series windows, split,
                 models, quality reports, joins.
- ``plans``      end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
- ``streaming``  Structured Streaming versions of the ingestion and scoring jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
