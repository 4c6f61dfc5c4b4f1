"""Random small inputs with many ties: Spark jobs against the row-by-row models."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators import lateness
from eventlens.sinks.jdbc import merge_statement
from tests import models as M
from tests.compare import assert_same_rows

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up click and reading rows: few keys, coarse times, so ties abound.
clicks_rows = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]),
                                 st.sampled_from(["./a", "./b"]),
                                 st.integers(0, 40).map(lambda t: t * 1000)),
                       min_size=1, max_size=60)
reading_rows = st.lists(st.tuples(st.sampled_from(["s1", "s2"]),
                                  st.integers(0, 30).map(lambda t: t * 2000),
                                  st.sampled_from([-1.0, 0.0, 5.0, 5.0, 6.0, 9.5])),
                        min_size=1, max_size=60)


@SETTINGS
@given(rows=clicks_rows)
def test_late_firings_match_model(spark, rows):
    pdf = pd.DataFrame([(i, *r) for i, r in enumerate(rows)],
                       columns=["seq", "user_id", "url", "ts_ms"])
    df = spark.createDataFrame(pdf, "seq long, user_id string, url string, ts_ms long")
    classified = lateness.classify_lateness(df, 10000, 2000, 6000, span=7)
    got = lateness.late_window_updates(classified, span=5).toPandas()
    want = M.late_window_updates(pdf, 10000, 2000, 6000)
    assert_same_rows(got, want, list(want.columns))


def test_merge_only_by_newer_rows():
    sql = merge_statement("t", "s", ["id"], ["ts", "v"], newer_by=["ts", "v"])
    assert ('WHEN MATCHED AND ((s."ts" > t."ts") OR (s."ts" = t."ts" AND s."v" > t."v")) '
            'THEN UPDATE') in sql
