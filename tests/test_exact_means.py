"""Mean retractions of readings of very different sizes, against exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from eventlens.functions.exact import part_range
from eventlens.operators.changelog import mean_retractions
from eventlens.sources.tables import SCHEMAS, stream_table
from eventlens.streaming import jobs, runner


def plain(rows):
    """(seq, step, is_add, mean) of every change, by a loop over the readings."""
    found, sums, counts = [], {}, {}
    for seq, key, _, value in rows:
        n, total = counts.get(key, 0), sums.get(key, Fraction(0))
        counts[key], sums[key] = n + 1, total + Fraction(repr(value))
        new = sums[key] / (n + 1)
        if n == 0:
            found.append((seq, 0, True, float(new)))
        elif new != total / n:
            found += [(seq, 0, False, float(total / n)), (seq, 1, True, float(new))]
    return found


def made_up_readings():
    """Readings made up for the test: sizes from 1e-320 to 1e300, cancelling signs, and means that stay."""
    rng = random.Random(4)
    values = [1e-14, 3e-14, 2e-14, 2e12, -2e12, 0.1, 0.2, 0.3, 0.2, -0.0, 0.15]
    rows = [(n, "small", v) for n, v in enumerate(values)]
    rows += [(100 + n, "wide", rng.choice([-1, 1]) * round(rng.random(), 9) * 10.0 ** rng.randint(-30, 25)) for n in range(60)]
    rows += [(200 + n, "ends", v) for n, v in enumerate([1e300, -1e300, 1e-320, 1e-320, 1.7976931348623157e308])]
    return [(seq, key, seq * 1000, value) for seq, key, value in rows]


def check(got, want):
    got = sorted((r["seq"], r["step"], r["is_add"], r["avg_temp"]) for r in got)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], rel=1e-14, abs=0)


def test_batch(spark):
    rows = made_up_readings()
    readings = spark.createDataFrame(rows, SCHEMAS["sensor_readings"])
    check(mean_retractions(readings, span=16).collect(), plain(rows))
    assert mean_retractions(readings.limit(0)).count() == 0
    assert len(part_range(readings.where("id = 'small' AND abs(temperature) BETWEEN 0.1 AND 1"), "temperature")) == 3


def test_stream(spark, tmp_path):
    rows = made_up_readings()
    spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.parquet(str(tmp_path / "in"))
    folds = jobs.mean_changes(jobs.reading_folds(stream_table(spark, str(tmp_path / "in"), "sensor_readings")))
    out, _ = runner.run_to_end(folds, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    check(runner.read_appended(spark, out).collect(), plain(rows))
