"""Streaming forms: multi-file replay, a restart from the checkpoint, batch equality."""

from __future__ import annotations

import os
import subprocess
import sys
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from eventlens.operators.joins import join_feeds
from eventlens.operators.rolling import jump_alert, keyed_running_count
from eventlens.sources.tables import SCHEMAS, read_table, stream_table
from eventlens.streaming import jobs, runner
from eventlens.streaming import lateness as late_stream
from tests.compare import assert_same_rows


def split_table(src_dir: str, name: str, out_dir: str, parts: int, order: str | None = "seq"):
    """Write a stored table as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    if order:
        table = table.sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # The file source picks files up in modification-time order; make
        # that order the arrival order even when files are written quickly.
        stamp = int(time.time()) - 3600 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def staged_replay(spark, tmp_path, src_dir, name, build, output_mode="append", parts=4,
                  order="seq", finish=None):
    """Feed half of the files, stop, feed the rest, restart from the checkpoint."""
    staging = tmp_path / "all"
    staging.mkdir()
    files = split_table(src_dir, name, str(staging), parts, order)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for batch in (files[: parts // 2], files[parts // 2:]):
        for f in batch:
            os.link(f, inbox / os.path.basename(f))
        stream = build(stream_table(spark, str(inbox), name, max_files_per_trigger=1))
        runner.run_to_end(stream, out, ckpt, output_mode, finish)
    return out


def test_replay_every_row_once(spark, sf0001, tmp_path):
    out = staged_replay(spark, tmp_path, sf0001, "page_views", lambda s: s)
    got = runner.read_appended(spark, out)
    want = read_table(spark, sf0001, "page_views")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_keyed_fold_matches_batch(spark, sf0001, tmp_path):
    out = staged_replay(spark, tmp_path, sf0001, "sensor_readings", jobs.keyed_readings_fold)
    got = runner.read_appended(spark, out).toPandas()
    readings = read_table(spark, sf0001, "sensor_readings")
    counts = keyed_running_count(readings).toPandas()
    assert_same_rows(got[["seq", "id", "n"]], counts, ["seq", "id", "n"])
    alerts = jump_alert(readings).toPandas()
    fired = got[got.alert]
    assert_same_rows(fired.rename(columns={"previous_temp": "p"}).assign(
        previous_temp=lambda d: d.p), alerts, ["seq", "id", "previous_temp"])


def test_stream_join_matches_batch(spark, sf0001, tmp_path):
    for name in ("left_feed", "right_feed"):
        d = tmp_path / name
        d.mkdir()
        split_table(sf0001, name, str(d), 2, order=None)
    left = stream_table(spark, str(tmp_path / "left_feed"), "left_feed")
    right = stream_table(spark, str(tmp_path / "right_feed"), "right_feed")
    out, _ = runner.run_to_end(join_feeds(left, right), str(tmp_path / "out"),
                               str(tmp_path / "ckpt"))
    got = runner.read_appended(spark, out).toPandas()
    want = join_feeds(read_table(spark, sf0001, "left_feed"),
                      read_table(spark, sf0001, "right_feed")).toPandas()
    assert_same_rows(got, want, ["key", "left_ts", "right_ts"])


def test_closed_windows_emit_once_after_watermark(spark, tmp_path):
    # Made-up clicks: window [0, 10 s) closes when event time reaches 12 s.
    schema = SCHEMAS["page_views"]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    batches = [
        [(1, "u1", "./home", 1000), (2, "u2", "./home", 2000), (3, "u1", "./cart", 9999)],
        [(4, "u3", "./home", 12500)],
        [(5, "u4", "./home", 3000), (6, "u4", "./cart", 25000)],
    ]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(inbox / f"b{i}"))
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
            .parquet(str(inbox))
        (stream.writeStream.option("checkpointLocation", ckpt)
         .foreachBatch(late_stream.closed_window_writer(out)).trigger(availableNow=True)
         .start().awaitTermination())
    got = late_stream.read_closed_windows(spark, out).orderBy("window_start", "url").collect()
    # The row at 3000 arrives after the watermark passed 12 s: it is dropped.
    assert [(r.url, r.window_start, r.views) for r in got] == [
        ("./cart", 0, 1), ("./home", 0, 2), ("./home", 10000, 1)]


@pytest.mark.parametrize("files", [1, 3])
def test_stream_table_reads_explicit_schema(spark, sf0001, tmp_path, files):
    inbox = tmp_path / "in"
    inbox.mkdir()
    split_table(sf0001, "text_lines", str(inbox), files)
    stream = stream_table(spark, str(inbox), "text_lines", max_files_per_trigger=1)
    assert stream.isStreaming
    out, _ = runner.run_to_end(stream.select("seq", F.length("line").alias("n")),
                               str(tmp_path / "o"), str(tmp_path / "c"))
    assert runner.read_appended(spark, out).count() == \
        read_table(spark, sf0001, "text_lines").count()


def test_registered_stream_jobs_match_batch(spark, sf0001):
    from eventlens.plans import clicks, text
    got = text.live_word_count_job(spark, sf0001).toPandas()
    want = text.word_count_job(spark, sf0001).toPandas()
    assert_same_rows(got, want, ["word", "count"])
    replayed = clicks.streamed_replay_job(spark, sf0001)
    stored = clicks.replay_job(spark, sf0001)
    assert replayed.count() == stored.count()
    assert replayed.exceptAll(stored).count() == 0


def test_reading_folds_match_batch(spark, sf0001, tmp_path):
    from eventlens.operators.changelog import mean_retractions
    from eventlens.operators.rolling import (count_window_avg, rolling_max, rolling_max_by,
                                             rolling_reduce)
    out = staged_replay(spark, tmp_path, sf0001, "sensor_readings", jobs.reading_folds)
    folds = runner.read_appended(spark, out)
    readings = read_table(spark, sf0001, "sensor_readings")
    pairs = [(jobs.hottest_so_far, rolling_max_by), (jobs.running_max_first_time, rolling_max),
             (jobs.running_max_own_time, rolling_reduce), (jobs.count_window_means,
                                                            count_window_avg),
             (jobs.mean_changes, mean_retractions)]
    for stream_view, batch_op in pairs:
        want = batch_op(readings).toPandas()
        got = stream_view(folds).toPandas()
        assert_same_rows(got, want, list(want.columns))


def test_click_folds_match_batch(spark, sf0001, tmp_path):
    from eventlens.operators.changelog import count_changelog
    from eventlens.operators.rolling import every_n_avg
    out = staged_replay(spark, tmp_path, sf0001, "page_views", jobs.click_folds)
    folds = runner.read_appended(spark, out)
    clicks = read_table(spark, sf0001, "page_views")
    for reset in (False, True):
        want = every_n_avg(clicks, 5, reset).toPandas()
        assert_same_rows(jobs.every_nth_mean(folds, 5, reset).toPandas(), want,
                         list(want.columns))
    want = count_changelog(clicks).toPandas()
    assert_same_rows(jobs.url_count_changes(folds).toPandas(), want, list(want.columns))


def test_running_word_counts_match_batch(spark, sf0001, tmp_path):
    from eventlens.operators.rolling import word_count_running
    out = staged_replay(spark, tmp_path, sf0001, "text_lines", jobs.running_word_counts)
    got = runner.read_appended(spark, out).toPandas()
    want = word_count_running(read_table(spark, sf0001, "text_lines")).toPandas()
    assert_same_rows(got, want, ["seq", "pos", "word", "count"])


def test_global_numbering_continues_after_restart(spark, sf0001, tmp_path):
    staging = tmp_path / "all"
    staging.mkdir()
    files = split_table(sf0001, "sensor_readings", str(staging), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, inbox / os.path.basename(f))
        stream = stream_table(spark, str(inbox), "sensor_readings", max_files_per_trigger=1)
        query = (stream.writeStream.option("checkpointLocation", ckpt)
                 .foreachBatch(jobs.global_numbering_writer(out)).trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    got = runner.read_appended(spark, out).orderBy("seq").toPandas()
    assert list(got.n) == list(range(1, len(got) + 1))
    assert len(got) == read_table(spark, sf0001, "sensor_readings").count()


OUTSIDE = """
import sys
sys.path.insert(0, sys.argv[1])
from eventlens.session import build_session
from eventlens.sources.tables import stream_stored_table
from eventlens.streaming import jobs, runner
spark = build_session("local[2]", shuffle_partitions=2)
readings = stream_stored_table(spark, sys.argv[2], "sensor_readings")
out, _ = runner.run_to_end(jobs.rising_alert_stream(readings))
print("alerts", runner.read_appended(spark, out).count())
"""


def test_timer_stream_started_from_another_folder(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", OUTSIDE, root, sf0001],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "alerts" in done.stdout, done.stderr[-2000:]


def test_exact_late_data_stream_matches_batch(spark, sf0001, tmp_path):
    from eventlens.plans import clicks
    staging = tmp_path / "all"
    staging.mkdir()
    files = split_table(sf0001, "page_views", str(staging), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, inbox / os.path.basename(f))
        stream = stream_table(spark, str(inbox), "page_views", max_files_per_trigger=1)
        query = (stream.writeStream.option("checkpointLocation", ckpt)
                 .foreachBatch(late_stream.late_data_writer(out)).trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    got = late_stream.read_firings(spark, out).toPandas()
    want = clicks.late_updates_job(spark, sf0001).toPandas()
    assert_same_rows(got, want, ["url", "window_start", "window_end", "firing", "views"])
    side = late_stream.read_expired(spark, out).toPandas()
    assert_same_rows(side, clicks.late_side_job(spark, sf0001).toPandas(),
                     ["seq", "user_id", "url", "ts_ms"])


def test_click_table_declared_on_a_stream(spark, sf0001, tmp_path):
    from eventlens.plans import clicks
    from eventlens.sources.ingest import register_click_table, scan_click_csv
    inbox = tmp_path / "in"
    inbox.mkdir()
    split_table(sf0001, "click_csv_lines", str(inbox), 2)
    lines = stream_table(spark, str(inbox), "click_csv_lines", max_files_per_trigger=1)
    register_click_table(scan_click_csv(lines).valid, "clickStream")
    rows = spark.sql("SELECT seq, user_id, url, ts_ms FROM clickStream")
    out, _ = runner.run_to_end(rows, str(tmp_path / "o"), str(tmp_path / "c"))
    got = runner.read_appended(spark, out).toPandas()
    want = clicks.click_table_job(spark, sf0001).drop("event_time").toPandas()
    assert_same_rows(got, want, ["seq", "user_id", "url", "ts_ms"])


def test_arrival_windows_count_every_row(spark, sf0001, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    split_table(sf0001, "sensor_readings", str(inbox), 2)
    stream = stream_table(spark, str(inbox), "sensor_readings", max_files_per_trigger=1)
    out, _ = runner.run_to_end(jobs.arrival_window_counts(stream), str(tmp_path / "o"),
                               str(tmp_path / "c"), "update")
    latest = runner.read_latest(spark, out, ["id", "window_start"])
    assert latest.agg(F.sum("count")).first()[0] == \
        read_table(spark, sf0001, "sensor_readings").count()


def test_salted_stream_join_matches_batch(spark, sf0001, tmp_path):
    for name in ("left_feed", "right_feed"):
        d = tmp_path / name
        d.mkdir()
        split_table(sf0001, name, str(d), 2, order=None)
    left = stream_table(spark, str(tmp_path / "left_feed"), "left_feed")
    right = stream_table(spark, str(tmp_path / "right_feed"), "right_feed")
    joined = join_feeds(left, right, hot_keys=["ord-000000"], salts=4)
    out, _ = runner.run_to_end(joined, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    got = runner.read_appended(spark, out).toPandas()
    want = join_feeds(read_table(spark, sf0001, "left_feed"),
                      read_table(spark, sf0001, "right_feed")).toPandas()
    assert_same_rows(got, want, ["key", "left_ts", "right_ts"])


def test_stream_stored_table_reads_file_or_folder(spark, sf0001, tmp_path):
    from eventlens.sources.tables import stream_stored_table
    folder = tmp_path / "text_lines.parquet"
    folder.mkdir()
    split_table(sf0001, "text_lines", str(folder), 3)
    want = read_table(spark, sf0001, "text_lines").count()
    for base in (str(tmp_path), sf0001):
        stream = stream_stored_table(spark, base, "text_lines", max_files_per_trigger=1)
        out, _ = runner.run_to_end(stream, str(tmp_path / f"o{len(base)}"),
                                   str(tmp_path / f"c{len(base)}"))
        assert runner.read_appended(spark, out).count() == want
