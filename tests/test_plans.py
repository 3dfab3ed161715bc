"""Physical-plan checks: where shuffles and Python may appear."""

from streamlens.plans import ages as A
from streamlens.plans import records as R
from streamlens.plans import windows as W


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ages_job_has_no_key_shuffle_and_no_python(spark, sf001):
    plan = _plan(A.ages_json_lenient(spark, sf001))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_window_counts_shuffle_once_with_partial_aggregation(spark, sf001):
    plan = _plan(W.window_counts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(W.window_counts(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<timestamp:timestamp>"
    text_plan = _plan(R.topic_text(spark, sf001).select("key"))
    assert "value" not in text_plan.split("ReadSchema: ")[1].split("\n")[0]


def test_copies_are_combined_before_the_shuffle(spark, sf001):
    plan = _plan(R.retry_duplicates(spark, sf001))
    assert "partial_count" in plan and "partial_min" in plan
