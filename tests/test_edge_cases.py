"""Long CSV fields, tiny readings, unfinished stream attempts, and windows longer than an Arrow batch."""

from __future__ import annotations

import pytest

from eventlens.functions.parse import parse_click_csv_lines
from eventlens.operators.changelog import mean_retractions
from eventlens.operators.windows import apply_full_window
from eventlens.sources.ingest import failed_clicks, failures_per_hour


def test_long_quoted_field_and_empty_quotes(spark):
    lines = [('"' + "a,\"\"" * 250_000 + '",./a,5',), ('"",./a,5',), ('u,"",6',)]
    got = parse_click_csv_lines(spark.createDataFrame(lines, "line string"), keep=[]).collect()
    assert [(len(r["user_id"] or ""), r["url"], r["ts_ms"], r["reason"]) for r in got] == [
        (750_000, "./a", 5, None), (0, "./a", 5, None), (1, None, 6, None)]
    assert got[1]["user_id"] is None


def test_means_of_tiny_readings(spark):
    rows = [(1, "s", 1e-7), (2, "s", 3e-7), (3, "s", 2e-7)]
    got = mean_retractions(spark.createDataFrame(rows, "seq long, id string, temperature double")).orderBy("seq", "step").collect()
    assert [(r["seq"], r["is_add"], round(r["avg_temp"] * 1e7, 6)) for r in got] == [(1, True, 1.0), (2, False, 1.0), (2, True, 2.0)]


@pytest.mark.parametrize("as_arrays", [False, True])
def test_window_function_gets_whole_windows(spark, as_arrays):
    def summary(group):
        assert isinstance(group, dict) == as_arrays and list(group) == ["id", "ts_ms", "temperature", "window_start", "window_end"]
        return [(list(group["id"])[0], int(max(group["window_end"])), len(group["id"]), int(sum(group["ts_ms"])), float(max(group["temperature"])))]

    rows = [(name, at, at / 2) for name in ("a", "b", None) for at in (*range(0, 11), 15000, 15001, -1)]
    readings = spark.createDataFrame(rows, "id string, ts_ms long, temperature double").repartition(5)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = apply_full_window(readings, summary, "id string, window_end long, n long, times long, highest double", as_arrays=as_arrays).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == 9 and set(map(tuple, got)) == {
        row for name in ("a", "b", None) for row in ((name, 0, 1, -1, -0.5), (name, 15000, 11, 55, 5.0), (name, 30000, 2, 30001, 7500.5))}


def test_failing_click_lines_per_hour(spark):
    # Made-up lines, valid and broken in every way that is told apart.
    hour = 3600000
    lines = [(1, "u ./a"), (2, f"u ./a {hour + 5}"), (3, " \t"), (4, "u ./a x"), (5, None),
             (6, f"u ./a {3 * hour}"), (7, "u"), (8, "u"), (9, "u ./a 99999999999999999999")]
    records = [(1, f"u,./a,{2 * hour + 1}"), (2, ""), (3, "u,./a"), (4, 'u,"./a,5'), (5, "u,./a,"),
               (6, '"u"x,./a,5'), (7, "u,./a,5,6")]
    schema = "seq long, line string"
    failed = failed_clicks(spark.createDataFrame(lines, schema).repartition(3),
                           spark.createDataFrame(records, schema).repartition(3))
    got = {tuple(r) for r in failures_per_hour(failed).collect()}
    assert got == {("lines", None, "fields", 1), ("lines", hour, "blank", 2), ("lines", hour, "time", 1),
                   ("lines", 3 * hour, "fields", 2), ("lines", 3 * hour, "time", 1),
                   ("csv", 2 * hour, "fields", 4), ("csv", 2 * hour, "time", 1)}
