"""Ingestion and forwarding as streams: every line once, across a restart."""

from __future__ import annotations

import pytest
from eventlens.sources.ingest import classified_rows, ingest_click_lines, ingest_sensor_lines, scan_click_csv
from eventlens.sources.tables import read_table
from eventlens.streaming import runner
from tests.test_streaming import staged_replay


@pytest.mark.parametrize("name,ingest", [("sensor_lines", ingest_sensor_lines), ("click_lines", ingest_click_lines),
                                         ("click_csv_lines", scan_click_csv)])
def test_valid_rows_and_quarantine_of_a_stream(spark, sf0001, tmp_path, name, ingest):
    out = staged_replay(spark, tmp_path, sf0001, name, lambda lines: classified_rows(ingest(lines)))
    got = runner.read_appended(spark, out)
    want = ingest(read_table(spark, sf0001, name))
    for status, rows in (("valid", want.valid), ("quarantine", want.quarantine)):
        stored = got.where(f"status = '{status}'").select(rows.columns)
        assert stored.count() == rows.count() > 0
        assert stored.exceptAll(rows).count() == 0
