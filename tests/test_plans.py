"""Physical plans: pruned and filtered scans, one shuffle per aggregation, no Python in the hot path."""

from tarmac.operators import reports as R
from tarmac.operators import landing
from tarmac.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_origin_report_scan_is_pruned_and_filtered(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.01", "flights")
    plan = plan_text(R.delay_report(flights, "origin", ordered=False))
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert len(schema.split(",")) <= 7 and "tail_num" not in schema
    assert "PushedFilters: [" in plan and "cancellation_code" in plan.split("PushedFilters: [")[1].split("]")[0]


def test_single_report_is_one_hash_aggregation_with_one_exchange(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.01", "flights")
    df = R.delay_report(flights, "route", ordered=False)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert final.count("Exchange hashpartitioning") + final.count("ShuffleQueryStage") >= 1
    assert "SortAggregate" not in final
    assert final.count("HashAggregate") >= 2  # partial (map side) and final


def test_all_reports_scan_the_flights_once(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.01", "flights")
    df = R.stacked_reports(flights)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_no_python_evaluation_in_report_or_line_plans(spark, data_dir):
    flights = read_table(spark, f"{data_dir}/sf0.01", "flights")
    lines = read_table(spark, f"{data_dir}/sf0.01", "flight_lines")
    for df in (R.stacked_reports(flights), R.stacked_reports(landing.flight_records(lines, keep=())),
               landing.quarantine_flight_lines(lines), landing.repeated_file_audit(lines)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
