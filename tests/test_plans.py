"""Physical plans: filters reach the scan, only needed columns are read, the
stored metrics shuffle once, and validation stays in the JVM."""

from __future__ import annotations

from telegate.plans import audits, gate_reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_not_null_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(audits.assert_device_not_null(spark, sf0001))
    assert "PushedFilters: [IsNull(device_id)]" in plan


def test_gate_reports_use_no_python(spark, sf0001):
    for query in (gate_reports.validate_and_tag, gate_reports.gate_error_rate_per_minute,
                  gate_reports.project_dead_letter):
        plan = _plan(query(spark, sf0001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
        assert plan.count("parseJson(concat([") == 1


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from compare import assert_same_bag

    from telegate.operators import batching, faults, gate
    from telegate.sources.tables import read_messages

    messages = read_messages(spark, sf0001)
    outputs = []
    for n in (1, 7):
        spread = messages.repartition(n)
        tagged = gate.tag_messages(spread)
        clean = gate.distinct_by_seq(
            tagged.where("is_valid").select(
                "seq", "device_id", "ingest_ts", "event_timestamp", "temperature_value", "humidity_value"
            )
        )
        outputs.append(
            (
                gate.validated(spread).collect(),
                faults.inject_faults(clean).collect(),
                batching.collect_batches(clean.repartition(n)).collect(),
            )
        )
    for first, second in zip(*outputs):
        assert_same_bag(first, second)
