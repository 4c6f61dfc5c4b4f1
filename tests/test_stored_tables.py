"""Whole jobs from raw input to stored tables, against row-by-row models."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
from eventlens.plans import clicks, sensors
from eventlens.sources.ingest import classified_rows, ingest_click_lines
from eventlens.sources.tables import stream_table
from eventlens.streaming import runner
from tests import models as M
from tests.compare import assert_same_rows
from tests.test_stream_windows import DELAY, with_closing_row
from tests.test_streaming import split_table, staged_replay
from tests.test_visits_and_incidents import base, check, rows_of

VISIT = "user_id visit_start visit_end clicks pages entry_url exit_url goal_ms"


def plain_visits(lines, gap=1800000, goal="./pay"):
    first = {}
    for seq, line in lines:
        parsed = M.parse_click(line)
        if parsed:
            first[parsed] = min(seq, first.get(parsed, seq))
    by_user = defaultdict(list)
    for (user, url, ts), seq in first.items():
        by_user[user].append((ts, seq, url))
    found = []
    for user, seen in by_user.items():
        seen.sort()
        starts = [i for i in range(len(seen)) if i == 0 or seen[i][0] - seen[i - 1][0] > gap]
        for a, b in zip(starts, [*starts[1:], len(seen)]):
            own = seen[a:b]
            goals = [ts for ts, _, url in own if url == goal or url.startswith(goal + "?")]
            found.append((user, own[0][0], own[-1][0], len(own), len({u for *_, u in own}), own[0][2], own[-1][2], min(goals, default=None)))
    return found


def test_visits(spark, base, tmp_path):
    lines = rows_of(base, "click_lines", "seq", "line")
    check(clicks.visit_history_job(spark, base, str(tmp_path)), plain_visits(lines), VISIT)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == sum(M.parse_click(line) is None for _, line in lines)


def test_visits_of_a_restarted_stream(spark, sf0001, tmp_path):
    out = staged_replay(spark, tmp_path, sf0001, "click_lines", lambda lines: classified_rows(ingest_click_lines(lines)))
    got = clicks.write_visits(runner.read_appended(spark, out), str(tmp_path / "tables"))
    check(got, plain_visits(rows_of(sf0001, "click_lines", "seq", "line")), VISIT)


def test_retention(spark, base):
    seen = defaultdict(set)
    for user, ts in rows_of(base, "page_views", "user_id", "ts_ms"):
        seen[user].add(ts // 3600000)
    cohorts = defaultdict(list)
    for periods in seen.values():
        cohorts[min(periods)].append(periods)
    want = []
    for start, users in cohorts.items():
        for period in set().union(*users):
            returned = sum(period in periods for periods in users)
            want.append((start * 3600000, period - start, len(users), returned, returned / len(users)))
    check(clicks.retention_job(spark, base), want, "cohort_start later cohort_users returned share")


def test_minute_series(spark, base, tmp_path):
    latest = {}
    for seq, line in sorted(rows_of(base, "sensor_lines", "seq", "line")):
        parsed = M.parse_sensor(line)
        if parsed:
            latest[parsed[:2]] = parsed[2]
    best = {}
    for (name, ts), temp in sorted(latest.items()):
        for minute in range(-(-ts // 60000) * 60000, ts + 300000, 60000):
            best[name, minute] = (name, minute, temp, minute - ts)
    check(sensors.minute_series_job(spark, base, str(tmp_path)), list(best.values()), "id minute_ms temperature age_ms")


def test_click_windows_store_bad_and_expired_rows(spark, base, tmp_path):
    lines = M.load(base, "click_lines")
    parsed = pd.DataFrame([(seq, *M.parse_click(line)) for seq, line in lines[["seq", "line"]].itertuples(index=False) if M.parse_click(line)],
                          columns=["seq", "user_id", "url", "ts_ms"])
    clicks.click_file_windows_job(spark, base, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == len(lines) - len(parsed)
    want = M.late_side_output(parsed)
    for expired in (spark.read.parquet(str(tmp_path / "expired")), clicks.click_file_dropped_job(spark, base)):
        assert_same_rows(expired.toPandas(), want, ["seq", "user_id", "url", "ts_ms"])


def test_event_time_is_cut_to_seconds(spark, base):
    got = {r["seq"]: r for r in sensors.event_time_job(spark, base).selectExpr("*", "unix_micros(event_time) AS micros").collect()}
    for seq, ts in rows_of(base, "sensor_readings", "seq", "ts_ms"):
        assert got[seq]["micros"] == ts // 1000 * 10**6


def test_alert_feed_of_a_restarted_stream(spark, sf0001, tmp_path):
    for name in ("src", "all", "inbox"):
        (tmp_path / name).mkdir()
    source = with_closing_row(sf0001, "sensor_readings", tmp_path / "src")
    files = split_table(source, "sensor_readings", str(tmp_path / "all"), 4)
    for part in (files[:2], files[2:]):
        for file in part:
            os.link(file, tmp_path / "inbox" / os.path.basename(file))
        stream = stream_table(spark, str(tmp_path / "inbox"), "sensor_readings", max_files_per_trigger=1)
        got = sensors.extend_alert_feed(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), DELAY)
    want = sensors.alert_feed_job(spark, source).toPandas()
    assert set(want["kind"]) == {"jump", "rising"}
    assert_same_rows(got.toPandas(), want, list(want.columns))
