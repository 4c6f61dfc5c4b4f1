"""Funnels, page moves, merged clicks, feed matching and incidents against row-by-row models."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from eventlens.plans import clicks
from tests import models as M
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def rows_of(base, name, *columns):
    frame = M.load(base, name)[list(columns)].astype(object)
    return list(frame.where(frame.notna(), None).itertuples(index=False, name=None))


def plain_funnel(views, pages):
    times = defaultdict(list)
    for user, url, ts in views:
        for n, page in enumerate(pages):
            if url is not None and (url == page or url.startswith(page + "?")):
                times[user, n].append(ts)
    found, start, reached = [], {}, {user: -1 for user, _, _ in views}
    for n, page in enumerate(pages):
        after = {user: min([t for t in times[user, n] if t > at or n == 0], default=None) for user, at in reached.items()}
        reached = {user: t for user, t in after.items() if t is not None}
        start = start or reached
        found.append((n + 1, page, len(reached), sum(t - start[u] for u, t in reached.items()) / len(reached) if reached else None))
    return found


def plain_moves(views, gap):
    first = {}
    for seq, user, url, ts in views:
        if url is not None:
            first[user, url, ts] = min(seq, first.get((user, url, ts), seq))
    by_user = defaultdict(list)
    for (user, url, ts), seq in first.items():
        by_user[user].append((ts, seq, url))
    moves, users = Counter(), defaultdict(set)
    for user, seen in by_user.items():
        before = None
        for ts, _, url in [*sorted(seen), (None, None, None)]:
            new = before is None or ts is None or ts - before[0] > gap
            steps = ([(before[1], None)] if before else []) + ([(None, url)] if ts is not None else []) if new else [(before[1], url)]
            for step in steps:
                moves[step] += 1
                users[step].add(user)
            before = (ts, url)
    return [(*step, n, len(users[step])) for step, n in moves.items()]


def plain_incidents(records, threshold=30.0):
    by_id = defaultdict(list)
    for part, offset, at, value in sorted(set(records)):
        parsed = M.parse_sensor(value)
        if parsed:
            by_id[parsed[0]].append((parsed[1], at, part, offset, parsed[2]))
    found = []
    for name, readings in by_id.items():
        runs, is_open = [], False
        for ts, *_, temp in sorted(readings):
            if temp > threshold:
                if not is_open:
                    runs.append([ts, ts, 0, temp, None])
                runs[-1][1:4] = ts, runs[-1][2] + 1, max(runs[-1][3], temp)
            elif is_open:
                runs[-1][4] = ts
            is_open = temp > threshold
        found += [(name, n, *run) for n, run in enumerate(runs, 1)]
    return found


def check(got, want, columns):
    names = columns.split()
    assert got.columns == names
    assert_same_rows(got.toPandas(), pd.DataFrame(want, columns=names, dtype=object), names)


def test_funnel(spark, base):
    pages = ("./home", "./prod", "./cart", "./pay")
    check(clicks.funnel_job(spark, base), plain_funnel(rows_of(base, "page_views", "user_id", "url", "ts_ms"), pages), "step page users avg_ms")


def test_page_moves(spark, base):
    views = rows_of(base, "page_views", "seq", "user_id", "url", "ts_ms")
    check(clicks.page_flow_job(spark, base), plain_moves(views, 1800000), "from_url to_url moves users")


def test_click_history(spark, base, tmp_path):
    want = defaultdict(lambda: [0, 0, 0])

    def add(user, url, ts, source):
        want[M.jtrim(user) or None if user is not None else None, M.jtrim(url) or None if url is not None else None, ts][source] += 1

    for row in rows_of(base, "page_views", "user_id", "url", "ts_ms"):
        add(*row, 0)
    for source, (name, parse) in enumerate((("click_lines", M.parse_click), ("click_csv_lines", M.parse_csv)), 1):
        for (line,) in rows_of(base, name, "line"):
            parsed = parse(line)
            if parsed:
                add(*parsed, source)
    for _ in range(2):
        got = clicks.click_history_job(spark, base, str(tmp_path))
        check(got, [(*key, *counts) for key, counts in want.items()], "user_id url ts_ms from_stream from_lines from_csv")


def test_reconciliation(spark, base):
    sides = [defaultdict(list), defaultdict(list)]
    for side, name in zip(sides, ("left_feed", "right_feed")):
        for key, ts in rows_of(base, name, "key", "ts_ms"):
            side[key].append(ts)
    want = []
    for key in sides[0].keys() | sides[1].keys():
        left, right = (side.get(key, []) for side in sides)
        first = [min(times, default=None) for times in (left, right)]
        status = "matched" if left and right else "left_only" if left else "right_only"
        want.append((key, status, len(left), len(right), *first, first[1] - first[0] if left and right else None))
    check(clicks.reconciliation_job(spark, base), want, "key status left_rows right_rows first_left_ms first_right_ms wait_ms")


INCIDENT = "id incident start_ms last_hot_ms readings peak_temp cleared_ms"


def sensor_records(base):
    return [r[1:] for r in rows_of(base, "queue_messages", "topic", "kafka_partition", "msg_offset", "msg_ts", "value") if r[0] == "sensor"]
