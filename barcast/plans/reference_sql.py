"""Reference SQL (DuckDB dialect) stating what the bar and forecast jobs return.

Each constant is a complete query over the input tables registered as views under
their own names (bar_rows, bar_docs, feeds, pairs).  They are written the simple
way -- whole-series windows, correlated lookups -- so that they are easy to check by
eye; the tests run them with DuckDB and compare with the Spark jobs.
"""

# Shared steps: parsed CSV lines, flattened envelope elements, and the de-duplicated,
# cleaned, labelled and split series.  ``{h}`` is the horizon; ``{drop}`` rows are cut
# from the end of every cleaned series before labelling (a walk-forward fold); ``{keep}``
# is a condition on the de-duplicated bars (``r.time_ms``) applied before cleaning.
_STEPS_TEMPLATE = r"""
lines AS (
    SELECT feed_id,
           regexp_replace(time,   '^\s+|\s+$', '', 'g') AS t_time,
           regexp_replace(open,   '^\s+|\s+$', '', 'g') AS t_open,
           regexp_replace(close,  '^\s+|\s+$', '', 'g') AS t_close,
           regexp_replace(high,   '^\s+|\s+$', '', 'g') AS t_high,
           regexp_replace(low,    '^\s+|\s+$', '', 'g') AS t_low,
           regexp_replace(volume, '^\s+|\s+$', '', 'g') AS t_volume,
           time AS r_time, open AS r_open, close AS r_close, high AS r_high, low AS r_low,
           volume AS r_volume,
           ingested_at AT TIME ZONE 'UTC' AS ingested_at
    FROM bar_rows
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_time, '[0-9]+') THEN try_cast(t_time AS BIGINT) END AS time_ms,
        CASE WHEN regexp_full_match(t_open,   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_open AS DOUBLE) END AS open,
        CASE WHEN regexp_full_match(t_close,  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_close AS DOUBLE) END AS close,
        CASE WHEN regexp_full_match(t_high,   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_high AS DOUBLE) END AS high,
        CASE WHEN regexp_full_match(t_low,    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_low AS DOUBLE) END AS low,
        CASE WHEN regexp_full_match(t_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t_volume AS DOUBLE) END AS volume,
        (coalesce(t_open, '') = '' OR lower(t_open) = 'nan' OR regexp_full_match(t_open, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        AND (coalesce(t_close, '') = '' OR lower(t_close) = 'nan' OR regexp_full_match(t_close, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        AND (coalesce(t_high, '') = '' OR lower(t_high) = 'nan' OR regexp_full_match(t_high, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        AND (coalesce(t_low, '') = '' OR lower(t_low) = 'nan' OR regexp_full_match(t_low, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        AND (coalesce(t_volume, '') = '' OR lower(t_volume) = 'nan' OR regexp_full_match(t_volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
        AS measures_ok
    FROM lines
),
parsed AS (
    SELECT *, (time_ms IS NOT NULL AND measures_ok) AS valid FROM typed
),
elements AS (
    SELECT d.doc_id, d.feed_id, d.received_at AT TIME ZONE 'UTC' AS received_at,
           CAST(u.i - 1 AS INTEGER) AS pos,
           CAST(json_extract(u.e, '$.time') AS BIGINT) AS time_ms,
           CAST(json_extract(u.e, '$.open') AS DOUBLE) AS open,
           CAST(json_extract(u.e, '$.close') AS DOUBLE) AS close,
           CAST(json_extract(u.e, '$.high') AS DOUBLE) AS high,
           CAST(json_extract(u.e, '$.low') AS DOUBLE) AS low,
           CAST(json_extract(u.e, '$.volume') AS DOUBLE) AS volume
    FROM bar_docs d,
         LATERAL (
             SELECT unnest(r) AS e, generate_subscripts(r, 1) AS i
             FROM (SELECT CAST(json_extract(regexp_replace(d.body, '^' || chr(65279), ''), '$.results') AS JSON[]) AS r)
         ) u
),
symbols AS (
    SELECT f.feed_id, p.symbol, f.format FROM feeds f LEFT JOIN pairs p USING (pair_id)
),
candidates AS (
    SELECT feed_id, time_ms, open, close, high, low, volume, ingested_at AS arrival,
           CAST(NULL AS BIGINT) AS doc_id, CAST(NULL AS INTEGER) AS pos, 'csv' AS src
    FROM parsed WHERE valid
    UNION ALL
    SELECT feed_id, time_ms, open, close, high, low, volume, received_at,
           doc_id, pos, 'json'
    FROM elements WHERE time_ms IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY feed_id, time_ms
        ORDER BY arrival DESC, open DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST,
                 low DESC NULLS LAST, volume DESC NULLS LAST, doc_id DESC NULLS LAST,
                 pos DESC NULLS LAST) AS rk
    FROM candidates
),
unified AS (
    SELECT r.feed_id, s.symbol, s.format, r.time_ms, make_timestamp(r.time_ms * 1000) AS time,
           r.open, r.close, r.high, r.low, r.volume, r.arrival, r.src
    FROM ranked r LEFT JOIN symbols s USING (feed_id)
    WHERE rk = 1 AND {keep}
),
filled AS (
    SELECT feed_id, symbol, time_ms, time,
        last_value(open IGNORE NULLS)   OVER w AS open,
        last_value(close IGNORE NULLS)  OVER w AS close,
        last_value(high IGNORE NULLS)   OVER w AS high,
        last_value(low IGNORE NULLS)    OVER w AS low,
        last_value(volume IGNORE NULLS) OVER w AS volume
    FROM unified
    WINDOW w AS (PARTITION BY feed_id ORDER BY time_ms DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
clean AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed_id ORDER BY time_ms) - 1 AS pos,
        count(*) OVER (PARTITION BY feed_id) AS n
    FROM filled
    WHERE open IS NOT NULL AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND volume IS NOT NULL
),
series AS (
    SELECT feed_id, symbol, time_ms, pos, n - {drop} AS n, close FROM clean WHERE pos < n - {drop}
),
labelled AS (
    SELECT * FROM (
        SELECT feed_id, symbol, time_ms, pos, n, close,
               lead(close, {h}) OVER (PARTITION BY feed_id ORDER BY pos) AS future
        FROM series
    ) WHERE pos <= n - {h} - 1
),
pool AS (
    SELECT *, md5('42:' || feed_id || ':' || time_ms) AS h
    FROM labelled WHERE n >= 3 * {h} AND pos <= n - 2 * {h} - 1
),
split AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY h, time_ms)
              <= ceil(0.25 * (n - 2 * {h})) AS is_test
    FROM pool
),
train AS (SELECT * FROM split WHERE NOT is_test),
line AS (
    SELECT feed_id,
           CASE WHEN var_pop(close) = 0 THEN 0.0 ELSE regr_slope(future, close) END AS slope,
           CASE WHEN var_pop(close) = 0 THEN avg(future) ELSE regr_intercept(future, close) END AS intercept,
           count(*) AS n_train
    FROM train GROUP BY feed_id
),
leaf AS (
    SELECT feed_id, CAST(CAST(close AS FLOAT) AS DOUBLE) AS x, avg(future) AS value, count(*) AS n
    FROM train GROUP BY 1, 2
),
evaluation AS (
    SELECT e.*, s.close AS lag_close
    FROM labelled e JOIN labelled s ON s.feed_id = e.feed_id AND s.pos = e.pos - {h}
    WHERE e.n >= 3 * {h} AND e.pos BETWEEN e.n - 2 * {h} AND e.n - {h} - 1
)
"""

# Nearest-leaf tree prediction for a value column ``v`` of a relation ``probe``.
_TREE_PREDICT = r"""
(SELECT CASE
    WHEN s.x IS NULL THEN p.value
    WHEN p.x IS NULL THEN s.value
    WHEN CAST(CAST({v} AS FLOAT) AS DOUBLE) <= (p.x + s.x) / 2 THEN p.value
    ELSE s.value END
 FROM (SELECT 1) one
 LEFT JOIN (SELECT x, value FROM leaf l WHERE l.feed_id = {probe}.feed_id
            AND l.x <= CAST(CAST({v} AS FLOAT) AS DOUBLE) ORDER BY x DESC LIMIT 1) p ON TRUE
 LEFT JOIN (SELECT x, value FROM leaf l WHERE l.feed_id = {probe}.feed_id
            AND l.x > CAST(CAST({v} AS FLOAT) AS DOUBLE) ORDER BY x ASC LIMIT 1) s ON TRUE)
"""


def _validation(prediction: str) -> str:
    return f"""
SELECT feed_id, symbol, make_timestamp(time_ms * 1000) AS time,
       CAST(close AS FLOAT) AS close, CAST(future AS FLOAT) AS future,
       CAST(prediction AS FLOAT) AS prediction,
       CAST((future - prediction) / nullif(future, 0) * 100 AS FLOAT) AS error_pct
FROM (SELECT e.*, {prediction} AS prediction FROM evaluation e {{join}}) q
"""


def _steps(h: int = 30, drop: int = 0, keep: str = "TRUE") -> str:
    return _STEPS_TEMPLATE.replace("{h}", str(h)).replace("{drop}", str(drop)).replace("{keep}", keep)


def _with(body: str, h: int = 30, drop: int = 0, keep: str = "TRUE") -> str:
    return "WITH " + _steps(h, drop, keep) + body


CURATED_BARS_SQL = _with(
    "SELECT feed_id, symbol, time_ms, time, open, close, high, low, volume, arrival AS ingested_at "
    "FROM unified WHERE src = 'csv'"
)

BAD_LINE_QUARANTINE_SQL = _with(
    "SELECT feed_id, r_time AS time, r_open AS open, r_close AS close, r_high AS high, r_low AS low, "
    "r_volume AS volume, ingested_at, "
    "CASE WHEN time_ms IS NULL THEN 'bad_time' ELSE 'bad_number' END AS reason "
    "FROM parsed WHERE NOT valid"
)

NUMERIC_PARSE_SQL = _with(
    "SELECT feed_id, time_ms, open, close, high, low, volume, ingested_at, valid FROM parsed"
)

ENVELOPE_FLATTEN_SQL = _with(
    "SELECT doc_id, feed_id, pos, time_ms, open, close, high, low, volume, received_at FROM elements"
)

ENVELOPE_BARS_SQL = _with(
    "SELECT feed_id, symbol, time_ms, time, open, close, high, low, volume, arrival AS received_at "
    "FROM unified WHERE src = 'json'"
)

UNIFIED_BARS_SQL = _with(
    "SELECT feed_id, symbol, format, time_ms, time, open, close, high, low, volume, arrival FROM unified"
)

TIME_POSITION_SQL = _with(
    "SELECT feed_id, time_ms, row_number() OVER (PARTITION BY feed_id ORDER BY time_ms) - 1 AS pos, "
    "count(*) OVER (PARTITION BY feed_id) AS n_bars, close FROM unified"
)

BACKFILLED_BARS_SQL = _with(
    "SELECT feed_id, symbol, time_ms, time, pos, n, open, close, high, low, volume FROM clean"
)

FUTURE_CLOSE_LABEL_SQL = _with("SELECT feed_id, time_ms, pos, n, close, future FROM labelled")

TRAINING_POOL_SQL = _with("SELECT feed_id, time_ms, pos, close, future FROM pool")

SCORING_WINDOW_SQL = _with(
    "SELECT feed_id, time_ms, pos, close, future FROM labelled "
    "WHERE n >= 90 AND pos BETWEEN n - 90 AND n - 61"
)

EVALUATION_WINDOW_SQL = _with(
    "SELECT feed_id, time_ms, pos, close, future FROM evaluation"
)

SERIES_PREVIEW_SQL = _with(
    "SELECT feed_id, symbol, time, pos, open, close, high, low, volume FROM clean WHERE pos < 5"
)

TRAIN_TEST_ASSIGNMENT_SQL = _with(
    "SELECT feed_id, time_ms, pos, close, future, is_test FROM split"
)

LINEAR_FIT_SQL = _with("SELECT feed_id, slope, intercept, n_train FROM line")

TREE_FIT_SQL = _with(
    "SELECT feed_id, x, (lag(x) OVER w + x) / 2 AS lo, (x + lead(x) OVER w) / 2 AS hi, value, n "
    "FROM leaf WINDOW w AS (PARTITION BY feed_id ORDER BY x)"
)

LINEAR_VALIDATION_SQL = _with(
    _validation("l.intercept + l.slope * e.lag_close").format(join="JOIN line l USING (feed_id)")
)

ALIGNED_LINEAR_VALIDATION_SQL = _with(
    _validation("l.intercept + l.slope * e.close").format(join="JOIN line l USING (feed_id)")
)

TREE_VALIDATION_SQL = _with(
    _validation(_TREE_PREDICT.format(v="e.lag_close", probe="e")).format(join="")
)

ALIGNED_TREE_VALIDATION_SQL = _with(
    _validation(_TREE_PREDICT.format(v="e.close", probe="e")).format(join="")
)


# Reports over raw lines, envelope elements and bars.

INPUT_SHAPE_SQL = _with(
    """, raw AS (SELECT feed_id, count(*) AS raw_lines FROM bar_rows GROUP BY feed_id),
    docs AS (SELECT feed_id, count(*) AS documents FROM bar_docs GROUP BY feed_id),
    elems AS (SELECT feed_id, count(*) AS elements FROM elements GROUP BY feed_id)
SELECT feed_id, coalesce(raw_lines, 0) AS raw_lines, coalesce(documents, 0) AS documents,
       coalesce(elements, 0) AS elements, CAST(6 AS INTEGER) AS columns
FROM raw FULL JOIN docs USING (feed_id) FULL JOIN elems USING (feed_id)"""
)

_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _field_status(t: str, number: str) -> str:
    return (
        f"CASE WHEN coalesce({t}, '') = '' THEN 'null' WHEN lower({t}) = 'nan' THEN 'nan' "
        f"WHEN {number} THEN 'num' ELSE 'bad' END"
    )


NAN_TEXT_COUNTS_SQL = _with(
    ", statuses AS ("
    + " UNION ALL ".join(
        f"SELECT feed_id, '{c}' AS column_name, "
        + _field_status(
            f"t_{c}",
            f"regexp_full_match(t_{c}, '[0-9]+') AND try_cast(t_{c} AS BIGINT) IS NOT NULL"
            if c == "time"
            else f"regexp_full_match(t_{c}, {_DECIMAL})",
        )
        + " AS s FROM lines"
        for c in ("time", "open", "close", "high", "low", "volume")
    )
    + """)
SELECT feed_id, column_name,
       count(*) FILTER (WHERE s = 'nan') AS nan_count,
       count(*) FILTER (WHERE s = 'null') AS null_count,
       count(*) FILTER (WHERE s = 'bad') AS bad_count
FROM statuses GROUP BY feed_id, column_name"""
)

DUPLICATE_LINE_REPORT_SQL = _with(
    """, valid_lines AS (
        SELECT feed_id, time_ms, open, close, high, low, volume, ingested_at FROM parsed WHERE valid),
    per_time AS (
        SELECT feed_id, time_ms, count(*) AS lines,
               count(DISTINCT (open, close, high, low, volume, ingested_at)) AS distinct_lines,
               count(DISTINCT (open, close, high, low, volume)) AS versions
        FROM valid_lines GROUP BY feed_id, time_ms)
SELECT feed_id, sum(lines) AS lines, sum(lines) - sum(distinct_lines) AS exact_repeats,
       count(*) AS keys, count(*) FILTER (WHERE versions >= 2) AS conflicting_keys,
       sum(lines) - count(*) AS superseded
FROM per_time GROUP BY feed_id"""
)

OHLC_CONSISTENCY_SQL = _with(
    """, rules AS (
        SELECT feed_id, time_ms, open, close, high, low, volume,
               coalesce(high < low, false) AS high_below_low,
               coalesce(open > high OR open < low, false) AS open_outside,
               coalesce(close > high OR close < low, false) AS close_outside,
               coalesce(open <= 0 OR close <= 0 OR high <= 0 OR low <= 0, false) AS non_positive,
               coalesce(volume < 0, false) AS negative_volume
        FROM unified)
SELECT * FROM rules
WHERE high_below_low OR open_outside OR close_outside OR non_positive OR negative_volume"""
)

GAP_REPORT_SQL = _with(
    """, steps AS (
        SELECT feed_id, time_ms, lag(time_ms) OVER (PARTITION BY feed_id ORDER BY time_ms) AS prev
        FROM unified)
SELECT feed_id, make_timestamp((prev + 60000) * 1000) AS gap_start,
       make_timestamp((time_ms - 60000) * 1000) AS gap_end,
       CAST(floor((time_ms - prev - 120000) / 60000) + 1 AS BIGINT) AS missing_minutes
FROM steps WHERE time_ms - prev > 60000"""
)

MINUTE_COVERAGE_SQL = _with(
    """, spans AS (
        SELECT feed_id, symbol, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS bars,
               CAST(floor((max(time_ms) - min(time_ms)) / 60000) + 1 AS BIGINT) AS span_minutes
        FROM unified GROUP BY feed_id, symbol),
    kept AS (SELECT feed_id, count(*) AS cleaned_bars FROM clean GROUP BY feed_id)
SELECT feed_id, symbol, make_timestamp(first_ms * 1000) AS first_time,
       make_timestamp(last_ms * 1000) AS last_time, bars, span_minutes,
       span_minutes - bars AS missing_minutes, bars / span_minutes AS coverage,
       coalesce(cleaned_bars, 0) AS cleaned_bars
FROM spans LEFT JOIN kept USING (feed_id)"""
)

LATE_ARRIVAL_REPORT_SQL = _with(
    """, lateness AS (
        SELECT feed_id, CAST(make_timestamp(time_ms * 1000) AS DATE) AS day,
               epoch_us(ingested_at) - (time_ms + 60000) * 1000 AS late_us
        FROM parsed WHERE valid)
SELECT feed_id, day, count(*) AS lines,
       count(*) FILTER (WHERE late_us > 3600000000) AS late_hour,
       count(*) FILTER (WHERE late_us > 86400000000) AS late_day,
       CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_lateness_s
FROM lateness GROUP BY feed_id, day"""
)

# Whole-table scoring, held-out metrics and the comparisons built on the validations.


def _scoring_full(prediction: str, join: str) -> str:
    return f""", scored AS (
        SELECT r.feed_id, r.time_ms, r.close, r.future, {prediction} AS prediction,
               s.feed_id IS NOT NULL AS in_pool, coalesce(s.is_test, false) AS is_test
        FROM labelled r {join}
        LEFT JOIN split s ON s.feed_id = r.feed_id AND s.time_ms = r.time_ms)
SELECT feed_id, time_ms, close, future, prediction,
       (future - prediction) / nullif(future, 0) * 100 AS error_pct, in_pool, is_test
FROM scored"""


LINEAR_SCORING_FULL_SQL = _with(
    _scoring_full("m.intercept + m.slope * r.close", "JOIN line m ON m.feed_id = r.feed_id")
)

TREE_SCORING_FULL_SQL = _with(
    _scoring_full(
        _TREE_PREDICT.format(v="r.close", probe="r"),
        "JOIN (SELECT DISTINCT feed_id FROM leaf) t ON t.feed_id = r.feed_id",
    )
)

HOLDOUT_METRICS_SQL = _with(
    f""", tests AS (
        SELECT 'linear' AS model, r.feed_id, r.future, m.intercept + m.slope * r.close AS prediction
        FROM split r JOIN line m ON m.feed_id = r.feed_id WHERE r.is_test
        UNION ALL
        SELECT 'tree', r.feed_id, r.future, {_TREE_PREDICT.format(v="r.close", probe="r")}
        FROM split r JOIN (SELECT DISTINCT feed_id FROM leaf) t ON t.feed_id = r.feed_id
        WHERE r.is_test)
SELECT feed_id, model, count(*) AS n_test, avg(abs(future - prediction)) AS mae,
       sqrt(avg((future - prediction) * (future - prediction))) AS rmse,
       avg(abs((future - prediction) / nullif(future, 0) * 100)) AS mape
FROM tests GROUP BY feed_id, model"""
)

_LINEAR_ROWS = _validation("l.intercept + l.slope * e.lag_close").format(
    join="JOIN line l USING (feed_id)"
)
_TREE_ROWS = _validation(_TREE_PREDICT.format(v="e.lag_close", probe="e")).format(join="")

MODEL_COMPARISON_SQL = _with(
    f""", linear_rows AS ({_LINEAR_ROWS}),
    tree_rows AS ({_TREE_ROWS}),
    lm AS (SELECT feed_id, symbol, avg(abs(CAST(error_pct AS DOUBLE))) AS linear_mape
           FROM linear_rows GROUP BY feed_id, symbol),
    tm AS (SELECT feed_id, avg(abs(CAST(error_pct AS DOUBLE))) AS tree_mape
           FROM tree_rows GROUP BY feed_id)
SELECT feed_id, symbol, linear_mape, tree_mape,
       CASE WHEN linear_mape IS NULL OR tree_mape IS NULL THEN 'tie'
            WHEN linear_mape < tree_mape THEN 'linear'
            WHEN linear_mape > tree_mape THEN 'tree' ELSE 'tie' END AS better
FROM lm LEFT JOIN tm USING (feed_id)"""
)

VALIDATION_SHAPE_CHECK_SQL = _with(
    f""", linear_rows AS ({_LINEAR_ROWS}),
    tree_rows AS ({_TREE_ROWS}),
    outputs AS (
        SELECT 'linear' AS model, feed_id, error_pct FROM linear_rows
        UNION ALL SELECT 'tree', feed_id, error_pct FROM tree_rows),
    feeds_kept AS (SELECT feed_id, max(n) AS n FROM clean GROUP BY feed_id),
    models AS (SELECT * FROM (VALUES ('linear'), ('tree')) v(model)),
    counted AS (
        SELECT m.model, f.feed_id, f.n,
               (SELECT count(*) FROM outputs o WHERE o.model = m.model AND o.feed_id = f.feed_id) AS rows,
               (SELECT count(*) FROM outputs o WHERE o.model = m.model AND o.feed_id = f.feed_id
                                                 AND o.error_pct IS NULL) AS null_error
        FROM feeds_kept f, models m)
SELECT model, feed_id, rows, CAST(5 AS INTEGER) AS columns,
       rows = 30 OR (rows = 0 AND n < 90) AS ok, null_error
FROM counted"""
)

# Manifest, pair and delivery reports.

PAIR_SUMMARY_SQL = _with(
    """, raw AS (SELECT feed_id, count(*) AS raw_lines FROM bar_rows GROUP BY feed_id),
    present AS (SELECT feed_id, count(*) AS bars FROM unified GROUP BY feed_id),
    kept AS (SELECT feed_id, count(*) AS cleaned FROM clean GROUP BY feed_id),
    per_feed AS (
        SELECT f.feed_id, f.pair_id, f.venue, coalesce(raw_lines, 0) AS raw_lines,
               coalesce(bars, 0) AS bars, coalesce(cleaned, 0) AS cleaned
        FROM feeds f LEFT JOIN raw USING (feed_id) LEFT JOIN present USING (feed_id)
        LEFT JOIN kept USING (feed_id))
SELECT f.pair_id, p.symbol, count(*) AS feeds, count(DISTINCT f.venue) AS venues,
       sum(f.raw_lines) AS raw_lines, sum(f.bars) AS bars, sum(f.cleaned) AS cleaned,
       count(*) FILTER (WHERE f.cleaned >= 90) AS modelled_feeds,
       sum(f.bars) / (SELECT count(*) FROM unified) AS share
FROM per_feed f LEFT JOIN pairs p ON p.pair_id = f.pair_id
GROUP BY f.pair_id, p.symbol"""
)

CROSS_VENUE_JOIN_SQL = _with(
    """, base AS (SELECT pair_id, min(feed_id) AS base_feed_id FROM feeds GROUP BY pair_id),
    others AS (
        SELECT b.pair_id, b.base_feed_id, f.feed_id AS other_feed_id
        FROM base b JOIN feeds f ON f.pair_id = b.pair_id AND f.feed_id <> b.base_feed_id)
SELECT p.symbol AS pair_symbol, o.base_feed_id, o.other_feed_id, c.time_ms,
       c.close AS base_close, oc.close AS other_close
FROM others o
LEFT JOIN pairs p ON p.pair_id = o.pair_id
JOIN clean c ON c.feed_id = o.base_feed_id
LEFT JOIN clean oc ON oc.feed_id = o.other_feed_id AND oc.time_ms = c.time_ms"""
)

FEED_MANIFEST_CHECK_SQL = _with(
    r""", raw AS (SELECT feed_id, count(*) AS raw_lines FROM bar_rows GROUP BY feed_id),
    docs AS (SELECT feed_id, count(*) AS documents FROM bar_docs GROUP BY feed_id),
    present AS (
        SELECT feed_id, count(*) AS bars, min(time_ms) AS first_ms, max(time_ms) AS last_ms
        FROM unified GROUP BY feed_id),
    manifest AS (
        SELECT f.feed_id, f.format, f.path, p.symbol,
               f.listed_at AT TIME ZONE 'UTC' AS listed_at,
               f.delisted_at AT TIME ZONE 'UTC' AS delisted_at,
               coalesce(raw_lines, 0) AS raw_lines, coalesce(documents, 0) AS documents,
               coalesce(bars, 0) AS bars, first_ms, last_ms,
               regexp_extract(f.path, '([^/]*)/?$', 1) AS last_part
        FROM feeds f LEFT JOIN pairs p USING (pair_id) LEFT JOIN raw USING (feed_id)
        LEFT JOIN docs USING (feed_id) LEFT JOIN present USING (feed_id)),
    named AS (
        SELECT *, lower(CASE WHEN format = 'csv'
                             THEN regexp_replace(last_part, '\.[cC][sS][vV]$', '')
                             ELSE last_part END) AS path_symbol
        FROM manifest)
SELECT feed_id, path_symbol,
       coalesce(path_symbol = lower(symbol), false) AS symbol_ok,
       CASE WHEN format = 'csv' THEN lower(path) LIKE '%.csv' AND documents = 0
            WHEN format = 'json' THEN path LIKE '%/' AND raw_lines = 0
            ELSE false END AS format_ok,
       raw_lines + documents AS raw_rows, bars,
       coalesce(bars = 0 OR (make_timestamp(first_ms * 1000) >= listed_at
                             AND (delisted_at IS NULL OR make_timestamp(last_ms * 1000) <= delisted_at)),
                false) AS in_listing
FROM named"""
)

DELIVERY_REPORT_SQL = _with(
    """, docs AS (
        SELECT d.doc_id, d.feed_id, d.path, d.body, d.received_at,
               starts_with(d.body, chr(65279)) AS with_bom,
               coalesce(json_array_length(json_extract(regexp_replace(d.body, '^' || chr(65279), ''),
                                                       '$.results')), 0) AS k,
               (SELECT max(e.time_ms) FROM elements e WHERE e.doc_id = d.doc_id) AS last_ms
        FROM bar_docs d),
    flagged AS (
        SELECT d.*,
               EXISTS (SELECT 1 FROM bar_docs e WHERE e.feed_id = d.feed_id AND e.path = d.path
                       AND e.received_at < d.received_at AND e.body = d.body) AS repeated,
               EXISTS (SELECT 1 FROM bar_docs e WHERE e.feed_id = d.feed_id AND e.path = d.path
                       AND e.received_at < d.received_at AND e.body <> d.body) AS revised,
               floor((epoch_us(d.received_at) - (floor(last_ms / 86400000) + 1) * 86400000000)
                     / 3600000000) AS delay_h
        FROM docs d)
SELECT feed_id, count(*) AS documents, count(DISTINCT path) AS paths,
       count(*) FILTER (WHERE repeated) AS repeated, count(*) FILTER (WHERE revised) AS revised,
       count(*) FILTER (WHERE k = 0) AS empty, count(*) FILTER (WHERE with_bom) AS with_bom,
       CAST(max(delay_h) FILTER (WHERE k > 0) AS BIGINT) AS max_delay_hours
FROM flagged GROUP BY feed_id"""
)

# Validations repeated over horizons and over walk-forward folds.


def _both_validations(tag: str, value: int, h: int = 30, drop: int = 0) -> str:
    linear = _with(_LINEAR_ROWS, h, drop)
    tree = _with(_TREE_ROWS, h, drop)
    columns = "feed_id, time, close, future, prediction, error_pct"
    return (
        f"SELECT CAST({value} AS INTEGER) AS {tag}, 'linear' AS model, {columns} FROM ({linear}) lv "
        f"UNION ALL SELECT CAST({value} AS INTEGER), 'tree', {columns} FROM ({tree}) tv"
    )


HORIZON_SWEEP_SQL = "\nUNION ALL\n".join(
    _both_validations("horizon", h, h=h) for h in (5, 15, 30, 60)
)

ROLLING_BACKTEST_SQL = "\nUNION ALL\n".join(
    _both_validations("fold", k, drop=30 * k) for k in range(5)
)

# Curated bars after dropping valid lines older than a one-day watermark: lines arrive in
# groups of equal ingested_at, and the watermark before a group is the largest bar time
# among valid lines of all earlier groups minus one day.
LATE_BAR_DROP_SQL = _with(
    """, valid_lines AS (SELECT * FROM parsed WHERE valid),
    arrival_groups AS (
        SELECT ingested_at, max(time_ms) AS group_max FROM valid_lines GROUP BY ingested_at),
    watermarks AS (
        SELECT ingested_at,
               max(group_max) OVER (ORDER BY ingested_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400000
                   AS watermark
        FROM arrival_groups),
    on_time AS (
        SELECT v.* FROM valid_lines v JOIN watermarks w ON w.ingested_at = v.ingested_at
        WHERE w.watermark IS NULL OR v.time_ms >= w.watermark),
    kept_ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY feed_id, time_ms
            ORDER BY ingested_at DESC, open DESC NULLS LAST, close DESC NULLS LAST,
                     high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rk
        FROM on_time)
SELECT feed_id, time_ms, open, close, high, low, volume, ingested_at FROM kept_ranked WHERE rk = 1"""
)

VENUE_PRICE_SPREAD_SQL = _with(
    """, quoted AS (
        SELECT f.pair_id, f.venue, u.time_ms, u.close
        FROM unified u JOIN feeds f ON f.feed_id = u.feed_id
        WHERE u.close IS NOT NULL AND NOT isnan(u.close)),
    per_minute AS (
        SELECT pair_id, time_ms, count(DISTINCT venue) AS venues, count(*) AS quotes,
               min(close) AS min_close, max(close) AS max_close
        FROM quoted GROUP BY pair_id, time_ms HAVING count(DISTINCT venue) >= 2)
SELECT m.pair_id, p.symbol, m.time_ms, m.venues, m.quotes, m.min_close, m.max_close,
       m.max_close - m.min_close AS spread,
       (m.max_close - m.min_close) / nullif(m.max_close, 0) AS rel_spread
FROM per_minute m LEFT JOIN pairs p ON p.pair_id = m.pair_id"""
)

DAILY_CANDLES_SQL = f"""
WITH b AS ({UNIFIED_BARS_SQL})
SELECT feed_id, symbol, CAST(make_timestamp(time_ms * 1000) AS DATE) AS day,
       arg_min(open, time_ms) FILTER (open IS NOT NULL) AS open,
       arg_max(close, time_ms) FILTER (close IS NOT NULL) AS close,
       max(high) AS high, min(low) AS low, sum(volume) AS volume, count(*) AS bars
FROM b GROUP BY ALL
"""

FEED_FRESHNESS_SQL = f"""
WITH b AS (SELECT feed_id, max(arrival) AS last_arrival FROM ({UNIFIED_BARS_SQL}) GROUP BY feed_id),
n AS (SELECT greatest((SELECT max(ingested_at) FROM bar_rows), (SELECT max(received_at) FROM bar_docs)) AS now),
f AS (
  SELECT feed_id, symbol, last_arrival, now, listed_at,
         CASE WHEN delisted_at <= now OR status = 'delisted' THEN 'delisted'
              WHEN f.listed_at > now THEN 'upcoming' ELSE 'listed' END AS listing
  FROM (SELECT feed_id, pair_id, listed_at, delisted_at FROM feeds) f
  JOIN (SELECT pair_id, symbol, status FROM pairs) USING (pair_id) LEFT JOIN b USING (feed_id), n
)
SELECT feed_id, symbol, listing, last_arrival,
       CAST(floor((epoch_us(now) - epoch_us(last_arrival)) / 3.6e9) AS BIGINT) AS silent_hours,
       listing = 'listed' AND epoch_us(now) - epoch_us(coalesce(last_arrival, listed_at)) > 48 * 3.6e9 AS alert
FROM f
"""

# The next 30 closes by each forecaster.  ``early`` holds the models compared on the latest
# quarter of the labelled rows, ``full`` those fitted on all of them.
_FORECASTERS = """
    {name}_line AS (
        SELECT feed_id,
               CASE WHEN var_pop(close) = 0 THEN 0.0 ELSE regr_slope(future, close) END AS slope,
               CASE WHEN var_pop(close) = 0 THEN avg(future) ELSE regr_intercept(future, close) END AS intercept
        FROM {train} GROUP BY feed_id),
    {name}_leaf AS (
        SELECT feed_id, CAST(CAST(close AS FLOAT) AS DOUBLE) AS x, avg(future) AS value
        FROM {train} GROUP BY 1, 2),
    {name}_scored AS (
        SELECT r.*, 'no_change' AS model, close AS prediction FROM {rows} r
        UNION ALL SELECT r.*, 'linear', m.intercept + m.slope * r.close
        FROM {rows} r JOIN {name}_line m USING (feed_id)
        UNION ALL SELECT r.*, 'tree', {tree} FROM {rows} r)"""


def _forecasters(name: str, train: str, rows: str) -> str:
    tree = _TREE_PREDICT.replace("FROM leaf l", f"FROM {name}_leaf l").format(v="r.close", probe="r")
    return _FORECASTERS.format(name=name, train=train, rows=rows, tree=tree)


NEXT_CLOSES_SQL = _with(
    f""", known AS (SELECT *, n - 30 - ceil(0.25 * (n - 30)) AS first_test FROM labelled WHERE n >= 90),
    early_train AS (SELECT * FROM known WHERE pos + 30 < first_test),
    test AS (SELECT * FROM known WHERE pos >= first_test),
    latest AS (SELECT * FROM clean WHERE n >= 90 AND pos >= n - 30),
    {_forecasters("early", "early_train", "test")},
    errors AS (
        SELECT feed_id, model, avg(abs(future - prediction)) AS test_mae FROM early_scored GROUP BY ALL),
    {_forecasters("full", "known", "latest")}
SELECT s.model, s.feed_id, s.symbol, CAST(s.pos - s.n + 31 AS INTEGER) AS step, s.time AS base_time,
       s.close AS base_close, s.prediction, e.test_mae,
       row_number() OVER (PARTITION BY s.feed_id, s.pos ORDER BY e.test_mae,
                          list_position(['no_change', 'linear', 'tree'], s.model)) = 1 AS chosen
FROM full_scored s JOIN errors e ON e.feed_id = s.feed_id AND e.model = s.model"""
)

# Both validation tables under the table and column names of older readers.
SOURCE_NAMED_TABLES_SQL = f"""
SELECT CASE WHEN f.format = 'csv' THEN 'valid' ELSE upper(p.base) END || v.ending AS table_name,
       v.feed_id, upper(p.base) || '_future' AS future_name, v.time, v.close, v.future, v.prediction, v.error_pct
FROM (SELECT '_lr_spark' AS ending, * FROM ({LINEAR_VALIDATION_SQL}) a
      UNION ALL SELECT '_tree_spark', * FROM ({TREE_VALIDATION_SQL}) b) v
JOIN feeds f USING (feed_id) JOIN pairs p USING (pair_id)
"""

# Both validations of one series per pair: of all feeds' bars for a minute, one with a close
# first, then the one of the greatest volume, then of the smallest feed.
_COIN_SERIES = """unified AS (
    SELECT pair_id AS feed_id, * EXCLUDE (feed_id, pair_id)
    FROM per_feed JOIN (SELECT feed_id, pair_id FROM feeds) USING (feed_id)
    QUALIFY row_number() OVER (
        PARTITION BY pair_id, time_ms ORDER BY close IS NULL, volume DESC NULLS LAST, feed_id) = 1
),
filled AS ("""


def _per_coin(sql: str) -> str:
    return sql.replace("unified AS (", "per_feed AS (").replace("filled AS (", _COIN_SERIES, 1)


COIN_FORECAST_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, feed_id AS pair_id, symbol, time, close, future, prediction, error_pct FROM ({_per_coin(sql)}) {model}_rows"
    for model, sql in (("linear", LINEAR_VALIDATION_SQL), ("tree", TREE_VALIDATION_SQL))
)

# Both models fitted anew at every midnight that a cadence of 1, 7 or 30 days asks for.
REFIT_CADENCE_SQL = _with(
    """, starts AS (SELECT feed_id, time_ms // 86400000 + 1 AS start FROM clean WHERE pos = 89),
    dated AS (
        SELECT l.feed_id, l.close, l.future, CAST(CAST(l.close AS FLOAT) AS DOUBLE) AS x,
               l.time_ms // 86400000 AS day, c.time_ms // 86400000 + 1 AS known, start
        FROM labelled l JOIN clean c ON c.feed_id = l.feed_id AND c.pos = l.pos + 30
        JOIN starts s ON s.feed_id = l.feed_id),
    scored AS (
        SELECT *, day - (day - start) % refit_days AS fit
        FROM dated, (SELECT unnest([1, 7, 30]) AS refit_days) WHERE day >= start),
    fits AS (SELECT DISTINCT feed_id, fit FROM scored),
    fitted AS (SELECT f.fit, d.* FROM fits f JOIN dated d ON d.feed_id = f.feed_id AND d.known <= f.fit),
    dated_lines AS (
        SELECT feed_id, fit,
               CASE WHEN min(close) = max(close) THEN 0.0 ELSE regr_slope(future, close) END AS slope,
               CASE WHEN min(close) = max(close) THEN avg(future) ELSE regr_intercept(future, close) END AS intercept
        FROM fitted GROUP BY feed_id, fit),
    leaves AS (SELECT feed_id, fit, x, avg(future) AS value FROM fitted GROUP BY feed_id, fit, x),
    predicted AS (
        SELECT s.feed_id, 'linear' AS model, refit_days, s.fit, future, intercept + slope * close AS prediction
        FROM scored s JOIN dated_lines l ON l.feed_id = s.feed_id AND l.fit = s.fit
        UNION ALL
        SELECT s.feed_id, 'tree', refit_days, s.fit, future,
               CASE WHEN a.x IS NULL OR s.x <= (b.x + a.x) / 2 THEN b.value ELSE a.value END
        FROM scored s
        ASOF LEFT JOIN leaves b ON b.feed_id = s.feed_id AND b.fit = s.fit AND s.x >= b.x
        ASOF LEFT JOIN leaves a ON a.feed_id = s.feed_id AND a.fit = s.fit AND s.x < a.x)
SELECT feed_id, model, CAST(refit_days AS INTEGER) AS refit_days, count(DISTINCT fit) AS refits, count(*) AS n_scored,
       avg(abs(future - prediction)) AS mae,
       avg(abs(future - prediction) / abs(nullif(future, 0)) * 100) AS mape
FROM predicted GROUP BY feed_id, model, refit_days"""
)

# Trades by both models' forecasts on the latest quarter of the labelled rows: the first
# signal opens one, and the next is the first signal at least 30 rows later.
FORECAST_TRADES_SQL = "WITH RECURSIVE " + _steps() + f""", known AS (
        SELECT *, n - 30 - ceil(0.25 * (n - 30)) AS first_test FROM labelled WHERE n >= 90),
    early_train AS (SELECT * FROM known WHERE pos + 30 < first_test),
    test AS (SELECT * FROM known WHERE pos >= first_test),
    {_forecasters("early", "early_train", "test")},
    signals AS MATERIALIZED (
        SELECT model, feed_id, pos FROM early_scored
        WHERE model <> 'no_change' AND close > 0 AND prediction - close > close * 1e-9),
    following AS MATERIALIZED (
        SELECT s.*, t.pos AS next_pos
        FROM signals s ASOF LEFT JOIN signals t ON t.model = s.model AND t.feed_id = s.feed_id AND s.pos + 30 <= t.pos),
    trades AS (
        SELECT f.*, 1 AS trade FROM following f
        JOIN (SELECT model, feed_id, min(pos) AS pos FROM signals GROUP BY ALL) USING (model, feed_id, pos)
        UNION ALL
        SELECT f.*, t.trade + 1 FROM trades t
        JOIN following f ON f.model = t.model AND f.feed_id = t.feed_id AND f.pos = t.next_pos)
SELECT t.model, t.feed_id, t.trade, b.time AS buy_time, b.close AS buy_close, s.time AS sell_time, s.close AS sell_close,
       (s.close - b.close) / b.close * 100 AS gain_pct
FROM trades t JOIN clean b ON b.feed_id = t.feed_id AND b.pos = t.pos
JOIN clean s ON s.feed_id = t.feed_id AND s.pos = t.pos + 30"""
