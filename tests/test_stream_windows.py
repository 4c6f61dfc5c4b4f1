"""Windows on streams: equal to the batch forms once closed, across a restart, and gone from the state."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.operators import windows
from eventlens.sources.tables import read_table
from eventlens.streaming import runner
from eventlens.streaming import windows as stream_windows
from tests.compare import assert_same_rows
from tests.test_streaming import staged_replay

DELAY = 4 * 3600000
CLOSING = 4 * 10**12


def with_closing_row(src_dir, name, out_dir):
    """The table with one more row, made up for the test, so late that it closes every other window."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    row = {"seq": CLOSING, "ts_ms": CLOSING, "user_id": "last", "url": "./last", "id": "last", "temperature": 0.0}
    last = pa.table({f.name: pa.array([row[f.name]], f.type) for f in table.schema})
    pq.write_table(pa.concat_tables([table, last]).replace_schema_metadata(None), f"{out_dir}/{name}.parquet")
    return str(out_dir)


CASES = {
    "url_counts": ("page_views", lambda s: stream_windows.closed_counts(s, ["url"], 10000, DELAY, count_name="views"), None,
                   lambda t: windows.tumble_count(t, ["url"], 10000, count_name="views")),
    "sensor_counts": ("sensor_readings", lambda s: stream_windows.closed_counts(s, ["id"], 15000, DELAY), None,
                      lambda t: windows.tumble_count(t, ["id"], 15000)),
    "one_second_counts": ("page_views", lambda s: stream_windows.closed_counts(s, ["url"], 1000, DELAY), None,
                          lambda t: windows.tumble_count(t, ["url"], 1000)),
    "top_urls": ("page_views", lambda s: stream_windows.closed_counts(s, ["url"], 10000, DELAY, 5000, count_name="views"), stream_windows.top_keys(),
                 windows.top_n_per_window),
    "visitors": ("page_views", lambda s: stream_windows.closed_counts(s, ["user_id"], 10000, DELAY, 2000), stream_windows.unique_visitors,
                 windows.slide_views_per_visitor),
    "sessions": ("sensor_readings", lambda s: stream_windows.closed_sessions(s, DELAY), None, windows.session_count),
    "user_function": ("sensor_readings",
                      lambda s: stream_windows.apply_closed_window(s, windows.window_row_count, "id string, window_end long, count long", DELAY), None,
                      lambda t: windows.apply_full_window(t, windows.window_row_count, "id string, window_end long, count long")),
}


@pytest.mark.parametrize("case", CASES)
def test_closed_windows_equal_the_batch_form(spark, sf0001, tmp_path, case):
    name, build, finish, batch = CASES[case]
    (tmp_path / "src").mkdir()
    source = with_closing_row(sf0001, name, tmp_path / "src")
    out = staged_replay(spark, tmp_path, source, name, build, finish=finish)
    got = runner.read_appended(spark, out).toPandas()
    want = batch(read_table(spark, sf0001, name)).toPandas()
    assert_same_rows(got, want, list(want.columns))


def test_closed_windows_leave_the_state(spark, sf0001, tmp_path):
    (tmp_path / "src").mkdir()
    source = with_closing_row(sf0001, "page_views", tmp_path / "src")
    stream = spark.readStream.schema(read_table(spark, source, "page_views").schema).parquet(source)
    query = runner.start(stream_windows.closed_counts(stream, ["url"], 10000, DELAY), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
