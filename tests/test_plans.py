"""Plan checks: filters reach the Parquet scan, column-only jobs stay in the JVM,
and every window carries a partition key."""

import contextlib
import io
import re

import pytest

from barlake.plans import backtests, indicators, lake, series
from conftest import data_root


def plan_text(df, mode: str = "extended") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", [indicators.sma_indicator, indicators.rsi_indicator,
                                 indicators.returns, series.daily_last, series.cadence_report])
def test_frequency_filter_is_pushed_to_the_scan(spark, job):
    text = plan_text(job(spark, data_root("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(frequency,(15min|1day)\)", text)


@pytest.mark.parametrize("job", [indicators.sma_indicator, indicators.rsi_indicator,
                                 backtests.risk_metrics, backtests.equity_curves,
                                 lake.trades_to_bars, series.regularize_series])
def test_column_only_jobs_have_no_python_nodes(spark, job):
    text = plan_text(job(spark, data_root("sf0.01")))
    for node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas"):
        assert node not in text


@pytest.mark.parametrize("job", [indicators.sma_indicator, backtests.equity_curves,
                                 indicators.trix_indicator, series.fill_gaps])
def test_windows_are_partitioned(spark, job):
    text = plan_text(job(spark, data_root("sf0.01")), "simple")
    windows = [line for line in text.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        # a window prints "[expressions], [partition keys], [order]": no empty key list
        assert not re.search(r"\], \[\], \[", line), line


def test_trade_bars_never_group_by_symbol_alone(spark):
    text = plan_text(lake.trades_to_bars(spark, data_root("sf0.01")), "simple")
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", text)
    assert keys and all("," in k for k in keys)
