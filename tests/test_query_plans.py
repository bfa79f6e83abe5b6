"""Physical plan checks that ensure the jobs scale to very large tables."""

import re

import pytest

from tillsight.plans.catalog import discover_jobs

# Jobs that neither fit a model nor publish output, mapped to the maximum number of payment columns they may read.
QUERIES = {
    "dataset_summary": 2,
    "integrity_audit": 7,
    "catalog_drift": 5,
    "volume_over_time": 3,
    "revenue_by_category_country": 5,
    "revenue_subtotals": 5,
    "monthly_growth": 4,
    "merchant_monthly_ranks": 3,
    "approx_amount_quantiles": 3,
    "chart_sample": 5,
    "rfm_profiles": 5,
    "quarterly_rfm_snapshots": 5,
    "top_customers_by_market": 3,
    "cohort_retention": 4,
    "product_amount_outliers": 4,
    "rapid_repeat_days": 5,
    "double_charges": 15,
    "failure_rate_alerts": 3,
    "customer_baselines": 3,
    "anomaly_features": 5,
    "prior_baseline_features": 5,
}


@pytest.fixture
def plan_of(spark, small_dir, no_broadcast, capsys, monkeypatch):
    """Return a function that captures the plans of a job's intermediate collects and writes, then its final plan."""

    def with_explain(action):
        def wrapper(df):
            df.explain("formatted")
            return action(df)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "collect", with_explain(df_class.collect))
    monkeypatch.setattr(df_class, "toArrow", with_explain(df_class.toArrow))
    monkeypatch.setattr(df_class, "write", property(with_explain(df_class.write.fget)))

    def explain(job: str) -> str:
        discover_jobs()[job](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def payment_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(r"Location: .*payments\.parquet", node)
    ]


def assert_distributed(plan: str) -> None:
    """Assert the plan has no cross join, row-at-a-time Python UDF, unpartitioned window or non-constant broadcast."""
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )
    assert set(re.findall(r"BroadcastExchange \(\d+\)\n[ :+-]*(\w+)", plan)) <= {
        "LocalTableScan"
    }


@pytest.mark.parametrize("job", QUERIES)
def test_queries_prune_columns_and_avoid_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert_distributed(plan)
    assert "Python" not in plan and "InArrow" not in plan
    column_counts = [
        re.search("ReadSchema: struct<(.*)>", scan)[1].count(":")
        for scan in payment_scans(plan)
    ]
    assert 0 < max(column_counts) <= QUERIES[job]


@pytest.mark.parametrize(
    "job",
    [
        "detect_anomalies",
        "score_histogram",
        "segment_customers",
        "tier_silhouette",
        "revenue_concentration",
        "generate_load_test_store",
    ],
)
def test_multi_step_jobs_are_fully_distributed(plan_of, job):
    assert_distributed(plan_of(job))


def test_payments_are_scored_only_once(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython", plan_of("detect_anomalies"), re.MULTILINE
            )
        )
        == 1
    )
