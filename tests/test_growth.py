"""How much the jobs copy, shuffle and repeat as their tables grow."""

from __future__ import annotations

import re

import pytest

from eventlens.operators import overlap, windows
from eventlens.plans import text

CLICKS = [("a", "./prod?id=1", 1000), ("a", "./prod?id=2", 11000), ("b", "./prod?id=1", 3000), ("b", "./prod?id=2", 3000), ("a", None, 45000)]


@pytest.fixture
def clicks(spark):
    return spark.createDataFrame(CLICKS, "user_id string, url string, ts_ms long")


def plan_of(rows, kind):
    return getattr(rows._jdf.queryExecution(), kind)().toString()


def test_small_files_share_a_micro_batch(spark, tmp_path):
    lines = spark.createDataFrame([(i, f"w{i % 3} x") for i in range(12)], "seq long, line string")
    lines.repartition(4).write.parquet(str(tmp_path / "text_lines.parquet"))

    def batches(counts):
        return len({re.search(r"batch_id=\d+", f).group() for f in counts.inputFiles()})

    together, apart = text.live_word_count_job(spark, str(tmp_path)), text.live_word_count_job(spark, str(tmp_path), max_bytes_per_trigger=1)
    assert batches(together) == 1 and batches(apart) == 4
    want = [("w0", 4), ("w1", 4), ("w2", 4), ("x", 12)]
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, apart.collect())) == want


def test_pairs_of_products_are_counted_once(clicks):
    """One aggregate counts the pairs; the other lists the masks."""
    found = overlap.also_viewed(clicks, broad_users=1)
    assert plan_of(found, "optimizedPlan").count("Aggregate [") == 2
    assert sorted(map(tuple, found.collect())) == [("1", 1, "2", 2, 1.0), ("2", 1, "1", 2, 1.0)]


def test_views_per_visitor_do_not_copy_visitors(clicks):
    found = windows.slide_views_per_visitor(clicks)
    assert "distinct" not in plan_of(found, "optimizedPlan")
    assert {r.window_start: (r.pv, r.uv, r.pv_per_uv) for r in found.collect() if r.window_start in (-8000, 0, 2000, 4000)} == {
        -8000: (1, 1, 1.0), 0: (3, 2, 1.5), 2000: (3, 2, 1.5), 4000: (1, 1, 1.0)}


def test_visitors_are_not_copied_to_every_window(clicks):
    found = windows.slide_unique(clicks)
    assert "distinct" not in plan_of(found, "optimizedPlan")
    assert {r.window_start: r.uv for r in found.collect()} == {
        -8000: 1, -6000: 2, -4000: 2, -2000: 2, 0: 2, 2000: 2, **dict.fromkeys([4000, 6000, 8000, 10000], 1), **dict.fromkeys(range(36000, 46000, 2000), 1)}


def test_visitors_of_all_slots_need_not_fit_one_task(clicks):
    """Clicks are not combined by visitor and slot before the shuffle, and put in order one stretch of time at a time."""
    plan = plan_of(windows.slide_unique(clicks), "optimizedPlan")
    assert not re.search(r"Aggregate \[_user", plan) and re.search(r"Window .*\[_user#\d+, _stretch#\d+L\]", plan)


def test_visitors_are_known_across_stretches(spark):
    """A stretch is 100 s long; clicks just before its end share windows with those just after."""
    times = {"a": [91000, 97999, 99999, 100000, 104000], "b": [98000, 107999, 108000], "c": [-1, 0, 200000], "d": [95000] * 3}
    table = spark.createDataFrame([(u, t) for u, all_times in times.items() for t in all_times], "user_id string, ts_ms long")
    want = {}
    for start in range(-20000, 210000, 2000):
        seen = [u for u, all_times in times.items() for t in all_times if start <= t < start + 10000]
        if seen:
            want[start] = len(seen), len(set(seen))
    assert {r.window_start: (r.pv, r.uv) for r in windows.slide_views_per_visitor(table).collect()} == want
