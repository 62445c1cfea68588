"""Every bar, series, model and report job against its reference SQL, on two data
sets: the small one with dirty lines and the odd one with nulls and repeated keys."""

import pytest

from barcast.plans import backtest, bars, named_tables, next_closes, reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

FLOAT32 = {"close", "future", "prediction", "error_pct"}


# Jobs that write their rows to a folder and return what they wrote.
WRITERS = [
    ("curated_bars", bars.load_curated_bars, set()),
    ("envelope_bars", bars.load_envelope_bars, set()),
    ("bad_line_quarantine", bars.load_quarantine, set()),
    ("forecast_trades", backtest.forecast_trading_backtest, set()),
    ("next_closes", next_closes.write_next_closes, set()),
    ("source_named_tables", named_tables.source_named_tables, FLOAT32),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,float32", WRITERS, ids=[w[0] for w in WRITERS])
def test_written_rows_match_reference_sql(spark, scratch_dir, sf, name, job, float32):
    root = data_root(sf)
    expected = duck(root, getattr(reference_sql, name.upper() + "_SQL"))
    actual = job(spark, root, f"{scratch_dir}/out").toPandas()
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9, float32=float32)
