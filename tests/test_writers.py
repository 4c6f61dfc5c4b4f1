"""Outputs written by the jobs: routes, text records, parsed tables, late-data files."""

from __future__ import annotations

import glob
import os
import uuid

import pytest

from eventlens.operators.lateness import classify_lateness
from eventlens.operators.transforms import ( route_by_threshold,
                                            )
from eventlens.operators.udfs import map_with_resource
from eventlens.plans import clicks
from eventlens.sources.tables import read_table


class RecordingResource:
    """Resource that leaves one marker file when opened and one when closed."""

    def __init__(self, folder):
        self.folder = folder
        self.name = uuid.uuid4().hex

    def __enter__(self):
        open(os.path.join(self.folder, self.name + ".open"), "w").close()
        return self

    def __exit__(self, *exc):
        open(os.path.join(self.folder, self.name + ".closed"), "w").close()

    def process(self, batch):
        return batch.select(["seq", "id", "temperature"])


def test_resource_opened_and_closed_once_per_partition(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    readings = read_table(spark, sf0001, "sensor_readings").select(
        "seq", "id", "temperature").repartition(3)
    out = map_with_resource(readings, lambda: RecordingResource(folder),
                            "seq bigint, id string, temperature double")
    assert out.count() == readings.count()
    opened = glob.glob(os.path.join(folder, "*.open"))
    closed = glob.glob(os.path.join(folder, "*.closed"))
    assert len(opened) == len(closed) == 3
