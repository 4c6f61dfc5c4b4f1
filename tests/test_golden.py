"""Small hand-built cases with known answers, and partitioning properties."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.functions.sql import register_split_pieces, register_string_hash
from eventlens.functions.text import (java_double_text, java_split, java_string_hash,
                                      java_timestamp_text, java_trim, utf16_length)
from eventlens.operators import lateness, rolling, windows
from eventlens.operators.changelog import count_changelog, mean_retractions
from eventlens.operators.joins import join_feeds
from eventlens.operators.prefix import Running, running
from eventlens.operators.transforms import route_by_threshold
from eventlens.sources.ingest import ingest_click_lines, ingest_sensor_lines, scan_click_csv
from tests import models as M
from tests.compare import assert_same_rows

READING = "seq long, id string, ts_ms long, temperature double"
CLICK = "seq long, user_id string, url string, ts_ms long"


def readings(spark, rows):
    """rows: (id, ts_ms, temperature) in arrival order."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], READING)


def clicks(spark, rows):
    """rows: (user, url, ts_ms) in arrival order."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], CLICK)


def test_java_split_trim_length(spark):
    cases = ["a,,b,,", "", ",,", ",a", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(java_split("s", ",")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], None]
    df = spark.createDataFrame([("\U0001F600",), ("",), (" \t x\r\n",)], "s string")
    out = df.select(utf16_length("s").alias("n"), java_trim("s").alias("t")).collect()
    assert [(r.n, r.t) for r in out] == [(2, "\U0001F600"), (0, ""), (6, "x")]


def test_string_hash_examples(spark):
    ids = ["sensor_1", "sensor_2", "", "\U0001F600", "Sensor_10 x"]
    df = spark.createDataFrame([(i,) for i in ids], "s string")
    name = register_string_hash(spark)
    api = [r[0] for r in df.select(java_string_hash("s", 33)).collect()]
    df.createOrReplaceTempView("hash_cases")
    sql = [r[0] for r in spark.sql(f"SELECT {name}(s, 33) FROM hash_cases").collect()]
    assert api == sql == [M.java_hash(i) for i in ids]
    assert api[:4] == [-1299876244, -1299876211, 0, 58505667]


def test_split_table_function(spark):
    name = register_split_pieces(spark)
    got = spark.sql(f"SELECT * FROM {name}('sensor_1', '_')").collect()
    assert [(r.pos, r.word, r.length) for r in got] == [(0, "sensor", 6), (1, "1", 1)]
    assert spark.sql(f"SELECT * FROM {name}('__', '_')").count() == 0
    assert [r.word for r in spark.sql(f"SELECT * FROM {name}('', '_')").collect()] == [""]


def test_text_formats(spark):
    df = spark.createDataFrame([(31.0, 0), (-4.25, 400), (1e7, 1772431212981), (1e-4, 40)],
                               "t double, ms long")
    out = df.select(java_double_text("t"), java_timestamp_text("ms")).collect()
    assert [tuple(r) for r in out] == [
        ("31.0", "1970-01-01 00:00:00.0"), ("-4.25", "1970-01-01 00:00:00.4"),
        ("1.0E7", "2026-03-02 06:00:12.981"), ("1.0E-4", "1970-01-01 00:00:00.04")]


def test_parsers_quarantine_bad_lines(spark):
    # Made-up raw lines, valid and malformed.
    lines = ["sensor_3,1772431212081,56", "sensor_7,1772431250071,8.210E+01", "a,1,NaN",
             "b,1", "c, 12,3", "d,12, 4.5 ", "e,99999999999999999999,1", "", "f,1,2,extra,"]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    parsed = ingest_sensor_lines(df)
    valid = {r.seq: (r.id, r.ts_ms, r.temperature) for r in parsed.valid.collect()}
    assert valid == {0: ("sensor_3", 1772431212081, 56.0), 1: ("sensor_7", 1772431250071, 82.1),
                     5: ("d", 12, 4.5), 8: ("f", 1, 2.0)}
    bad = {r.seq: r.reason for r in parsed.quarantine.collect()}
    assert set(bad) == {2, 3, 4, 6, 7} and bad[3] == "too_few_fields"
    seconds = ingest_sensor_lines(df, unit="s").valid.where("seq = 5").first()
    assert seconds.ts_ms == 12000
    clicks_df = spark.createDataFrame(
        [(0, "u1 ./cart 1000"), (1, " u2  ./x 5"), (2, "u3\t./y\r 7\r"), (3, "u4 ./z x1"),
         (4, "\tu5 ./w \t9\r extra")],
        "seq long, line string")
    got = {r.seq: (r.user_id, r.url, r.ts_ms) for r in ingest_click_lines(clicks_df).valid.collect()}
    assert got == {0: ("u1", "./cart", 1000), 4: ("u5", "./w", 9)}
    csv = spark.createDataFrame(
        [(0, "u1, ./cart,1000"), (1, '"u, jr"," ./a ""b""",5'), (2, ""), (3, "u,,7"),
         (4, "u,a,1,2"), (5, "u,a,x")], "seq long, line string")
    table = scan_click_csv(csv)
    got = {r.seq: (r.user_id, r.url, r.ts_ms) for r in table.valid.collect()}
    assert got == {0: ("u1", " ./cart", 1000), 1: ("u, jr", ' ./a "b"', 5), 3: ("u", None, 7)}
    assert {r.seq for r in table.quarantine.collect()} == {4, 5}


def test_route_threshold(spark):
    df = readings(spark, [("a", 1, 30.0), ("a", 2, 30.01)])
    assert [r.route for r in route_by_threshold(df).orderBy("seq").collect()] == ["low", "high"]


def test_rolling_examples(spark):
    df = readings(spark, [("s", 1, 5.0), ("s", 2, 5.0)])
    out = rolling.rolling_max_by(df).orderBy("seq").collect()
    assert [(r.max_seq, r.max_ts_ms, r.max_temperature) for r in out] == [(0, 1, 5.0)] * 2
    df = readings(spark, [("s", i, float(i)) for i in range(1, 14)])
    avgs = [r.avg_temp for r in rolling.count_window_avg(df, 10, 2).orderBy("seq").collect()]
    assert avgs == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]
    df = readings(spark, [("s", i, t) for i, t in enumerate([10.0, 20.0, 29.5, 19.5])])
    jumps = rolling.jump_alert(df, 10).orderBy("seq").collect()
    assert [(r.previous_temp, r.current_temp) for r in jumps] == [(10, 20), (29.5, 19.5)]
    df = readings(spark, [("s", i, t) for i, t in enumerate([10.0, 10.0, 40.0])])
    ret = mean_retractions(df).orderBy("seq", "step").collect()
    assert [(r.is_add, r.avg_temp) for r in ret] == [(True, 10), (False, 10), (True, 20)]


def test_every_n_examples(spark):
    df = clicks(spark, [("u", "./a", t) for t in range(1, 11)])
    plain = [r.avg_ts_ms for r in rolling.every_n_avg(df, 5).orderBy("seq").collect()]
    reset = [r.avg_ts_ms for r in rolling.every_n_avg(df, 5, reset=True).orderBy("seq").collect()]
    assert plain == [3, 5] and reset == [3, 8]


def test_session_example(spark):
    df = readings(spark, [("s", 0, 1.0), ("s", 60000, 1.0), ("s", 121000, 1.0)])
    got = sorted(tuple(r) for r in windows.session_count(df, 60000).collect())
    assert got == [("s", 0, 120000, 2), ("s", 121000, 181000, 1)]


def test_lateness_example(spark):
    times = [1000, 11999, 2000, 12000, 3000, 71999, 4000, 72000, 5000]
    df = clicks(spark, [("u", "./x", t) for t in times])
    classified = lateness.classify_lateness(df, 10000, 2000, 60000)
    classes = {r.ts_ms: r.lateness_class for r in classified.collect()}
    assert [t for t in times if classes[t] == "late"] == [3000, 4000]
    assert [t for t in times if classes[t] == "dropped"] == [5000]
    fires = lateness.late_window_updates(classified).where("window_start = 0") \
        .orderBy("firing").collect()
    assert [r.views for r in fires] == [2, 3, 4]


def test_pv_uv_recorded_values(spark):
    minute = 60000 * 29453860
    rows = [("Alice", 23386), ("Mary", 24393), ("Alice", 25396), ("Bob", 26397),
            ("Cary", 27400), ("Mary", 28405), ("Alice", 29410)]
    df = clicks(spark, [(u, "./home", minute + t) for u, t in rows])
    out = {(r.window_start - minute) // 1000: (r.pv, r.uv, r.pv_per_uv)
           for r in windows.slide_views_per_visitor(df, 10000, 2000).collect()}
    assert out[14] == (1, 1, 1.0) and out[16] == (3, 2, 1.5) and out[18] == (5, 4, 1.25)


def test_join_example(spark):
    schema = "key string, tag string, ts_ms long"
    left = spark.createDataFrame([("a", "x", 1000), ("b", "x", 2000), ("a", "x", 3000)], schema)
    right = spark.createDataFrame([("a", "y", 3000), ("b", "y", 4000), ("a", "y", 6000)], schema)
    got = sorted(tuple(r) for r in join_feeds(left, right).collect())
    assert got == [("a", 1000, 3000), ("a", 1000, 6000), ("a", 3000, 3000), ("a", 3000, 6000),
                   ("b", 2000, 4000)]


def test_changelog_first_row_null_url(spark):
    df = clicks(spark, [("u", None, 1), ("u", "./a", 2), ("u", None, 3), ("v", "./b", 4)])
    got = [tuple(r) for r in count_changelog(df).orderBy("seq", "step").collect()]
    assert got == [(0, 0, "+I", "u", 0), (1, 0, "-U", "u", 0), (1, 1, "+U", "u", 1),
                   (3, 0, "+I", "v", 1)]


def test_top_n_tie_break(spark):
    df = clicks(spark, [("u", u, 1000) for u in ["./b", "./a", "./c", "./c"]])
    got = [(r.window_start, r.rank, r.url) for r in
           windows.top_n_per_window(df, 10000, 5000, 2).orderBy("window_start", "rank").collect()]
    assert got == [(-5000, 1, "./c"), (-5000, 2, "./a"), (0, 1, "./c"), (0, 2, "./a")]


# ------------------------------------------------------------- properties

def hot_key_readings(spark, n=600, seed=7):
    """Made-up readings where one sensor holds a third of the rows, with ties."""
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(n * 3), n):
        sensor = "hot" if rng.random() < 0.34 else f"s{rng.randint(1, 9)}"
        rows.append((seq, sensor, rng.randint(0, 200) * 500, float(rng.randint(0, 6))))
    return spark.createDataFrame(rows, READING)


@pytest.mark.parametrize("span", [1, 7, 64])
def test_bucket_span_does_not_change_results(spark, span):
    df = hot_key_readings(spark).repartition(5)
    for fn in (rolling.keyed_running_count, rolling.rolling_max_by, rolling.rolling_max,
               rolling.rolling_reduce, rolling.jump_alert, mean_retractions):
        a = fn(df, span=span).toPandas()
        b = fn(df).toPandas()
        assert_same_rows(a, b, list(b.columns))
    a = rolling.count_window_avg(df, 10, 2, span=max(span, 10)).toPandas()
    b = rolling.count_window_avg(df, 10, 2).toPandas()
    assert_same_rows(a, b, list(b.columns))
    a = rolling.global_running_count(df.select("seq"), span=span).toPandas()
    assert sorted(a.n) == list(range(1, df.count() + 1))


def test_running_kinds_against_pandas(spark):
    df = hot_key_readings(spark, 300, seed=3)
    out = running(df, ["id"], ["seq"], {
        "c": Running("count", F.lit(1)), "s": Running("sum", F.col("temperature")),
        "mx": Running("max", F.col("temperature")), "mn": Running("min", F.col("temperature")),
        "f": Running("first", F.col("ts_ms")), "p": Running("prev", F.col("ts_ms")),
        "before": Running("max", F.col("ts_ms"), inclusive=False)}, span=5).toPandas()
    pdf = df.toPandas().sort_values("seq")
    g = pdf.groupby("id")
    exp = pd.DataFrame({"seq": pdf.seq, "c": g.cumcount() + 1, "s": g.temperature.cumsum(),
                        "mx": g.temperature.cummax(), "mn": g.temperature.cummin(),
                        "f": g.ts_ms.transform("first"), "p": g.ts_ms.shift(),
                        "before": g.ts_ms.transform(lambda s: s.cummax().shift())})
    exp["p"] = exp.p.astype(object).where(exp.p.notna(), None)
    exp["before"] = exp.before.astype(object).where(exp.before.notna(), None)
    merged = out.merge(exp, on="seq", suffixes=("", "_e"))
    assert len(merged) == len(pdf)
    for c in ["c", "s", "mx", "mn", "f"]:
        assert (merged[c] == merged[c + "_e"]).all(), c
    for c in ["p", "before"]:
        assert [None if pd.isna(x) else int(x) for x in merged[c]] == \
            [None if pd.isna(x) else int(x) for x in merged[c + "_e"]], c


def test_running_count_of_a_word_that_fills_the_lines(spark):
    # Made-up lines: one word many times a line, beside empty and null lines.
    lines = [(i, None if i == 7 else "the " * (i % 40) + "end") for i in range(300)]
    df = spark.createDataFrame(lines, "seq long, line string").repartition(3)
    got = rolling.word_count_running(df, span=50, block=4).where("word = 'the'").orderBy("seq", "pos")
    assert [r["count"] for r in got.collect()] == list(
        range(1, sum(i % 40 for i in range(300) if i != 7) + 1))


def test_salted_hot_key_join_is_exact(spark, sf0001):
    from eventlens.sources.tables import read_table
    left, right = read_table(spark, sf0001, "left_feed"), read_table(spark, sf0001, "right_feed")
    plain = join_feeds(left, right).toPandas()
    salted = join_feeds(left, right, hot_keys=["ord-000000"], salts=5).toPandas()
    assert_same_rows(salted, plain, ["key", "left_ts", "right_ts"])
