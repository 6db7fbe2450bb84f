"""The streams against the batch jobs, with source files that arrive in parts, late and again."""

from ratewise.plans import rates
from ratewise.session import scratch_path
from ratewise.sources.tables import Tables
from ratewise.streaming import rate_stream
from tests.compare import rows_match


def same(got, expected):
    expected = expected.select(*got.columns)
    return rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns) is None


def test_split_files_and_a_restart_give_the_batch_result(spark, small_root):
    t = Tables(spark, small_root)
    landing, store, progress = (scratch_path(spark, name) for name in ("landing", "store", "progress"))
    for part in t.rate_history.randomSplit([0.5, 0.5], seed=3):
        part.repartition(3).write.mode("append").parquet(landing)
        rate_stream.run_monthly_stream(spark, landing, store, progress, t.rate_series, t.economies, t.holiday_calendars,
                                       max_files_per_trigger=2)
    assert same(rate_stream.current_monthly(spark, store), rates.rate_monthly_compounding(spark, small_root))


def test_runs_hold_every_batch_once():
    for last in range(70):
        held = []
        for run in rate_stream.runs_up_to(last):
            held += range(run + 1 & run, run + 1)
        assert sorted(held) == list(range(last + 1))
        assert len(rate_stream.runs_up_to(last)) <= (last + 1).bit_length()
        # A run takes in whole runs, and all of its range.
        own = last + 1 & last
        inner = [k for run in rate_stream.runs_up_to(last - 1, after=own - 1) for k in range(run + 1 & run, run + 1)]
        assert sorted(inner) == list(range(own, last))


def test_a_large_file_is_typed_once_by_all_cores(spark, small_root, monkeypatch):
    landing, store, progress = (scratch_path(spark, name) for name in ("landing", "store", "progress"))
    Tables(spark, small_root).rate_history.coalesce(1).write.parquet(landing)
    typed, tasks = rate_stream.rate_lines.type_decision_cells, []
    monkeypatch.setattr(rate_stream.rate_lines, "type_decision_cells", lambda lines: tasks.append(lines.rdd.getNumPartitions()) or typed(lines))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rate_stream.run_decision_stream(spark, landing, store, progress)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks == [4]


def test_lines_of_a_large_file_are_stored_by_all_cores(spark, small_root):
    t = Tables(spark, small_root)
    landing, store, progress = (scratch_path(spark, name) for name in ("landing", "store", "progress"))
    t.rate_history.coalesce(1).write.parquet(landing)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rate_stream.run_monthly_stream(spark, landing, store, progress, t.rate_series, t.economies, t.holiday_calendars)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spark.read.parquet(f"{store}/lines").inputFiles()) == 4
