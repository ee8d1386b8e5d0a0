"""Scale properties visible in the physical plans: pushed filters, pruned reads, early top-k, aggregated windows."""

import contextlib
import io

import pytest

from tesoro.plans import activity, aml, core, profile, risk
from tesoro.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(risk.top_borrowers(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(core.reconcile_core_transactions(spark, sf001))
    assert "GreaterThanOrEqual(transaction_date,2026-01-01)" in plan
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,transaction_date:date,amount:double>" in plan
    plan = _plan(aml.aml_alerts_structuring(spark, sf001))
    assert "EqualTo(status,Aprobada)" in plan and "narrative" not in plan


def test_rolling_windows_run_over_daily_aggregates(spark, sf001):
    plan = _plan(aml.aml_alerts_spike(spark, sf001))
    tree = plan.split("\n\n")[0]
    window_at = tree.index("Window")
    assert "HashAggregate" in tree[window_at:]


def test_hot_customers_take_a_broadcast_path(spark, sf001):
    plan = _plan(activity.tx_amount_quantiles(spark, sf001))
    assert "Union" in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [activity.channel_mix_monthly, aml.aml_alerts_structuring,
                                 lambda spark, base: profile.profile_table(read_table(spark, base, "fact_transacciones"), "t")],
                         ids=["channel_mix_monthly", "aml_alerts_structuring", "profile_table"])
def test_scanning_tasks_hold_no_distinct_rows(spark, sf001, job):
    below_first_shuffle = _plan(job(spark, sf001)).split("\n\n")[0].rsplit("Exchange", 1)[1]
    assert "Scan" in below_first_shuffle and "HashAggregate" not in below_first_shuffle
