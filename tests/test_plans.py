"""Plan shapes: one JSON parse per message, scoring without Python, filters at the scan."""

from streamfit.plans import history, requests, topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_parses_each_value_once(spark, sf001):
    plan = _plan(topic.clean_topic_records(spark, sf001))
    assert plan.count("from_json") == 1, plan


def test_training_rows_parse_once(spark, sf001):
    plan = _plan(topic.topic_training_rows(spark, sf001))
    assert plan.count("from_json") == 1, plan


def test_scoring_runs_without_python(spark, sf001):
    for df in (requests.predict_requests_latest_model(spark, sf001),
               history.score_history_fixed_model(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_history_scan_prunes_columns(spark, sf001):
    plan = _plan(history.history_row_count(spark, sf001))
    assert "ReadSchema: struct<>" in plan, plan
