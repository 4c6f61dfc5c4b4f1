"""Sink transports: JDBC upsert on an in-process database, store writers with fake clients."""

from __future__ import annotations

import glob
import json
import os
import uuid

import pytest
from eventlens.sinks.jdbc import merge_statement
from eventlens.session import new_work_path

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _jvm_exec(spark, url, sql):
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(DERBY["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(sql)
    finally:
        conn.close()


def test_merge_statement_dialects():
    sql = merge_statement("t", "s", ["id"], ["temp"])
    assert sql.startswith("MERGE INTO t t USING s s ON t.\"id\" = s.\"id\"")
    assert "ON CONFLICT (\"id\")" in merge_statement("t", "s", ["id"], ["temp"], "postgres")
    assert "ON DUPLICATE KEY UPDATE `temp` = VALUES(`temp`)" in \
        merge_statement("t", "s", ["id"], ["temp"], "mysql")


class FileClient:
    """Fake store client: appends every call as a JSON line to its own file."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.out = open(self.path, "w")

    def hset_many(self, name, mapping):
        self.out.write(json.dumps(["hset", name, mapping]) + "\n")

    def bulk_index(self, index, docs):
        self.out.write(json.dumps(["index", index, docs]) + "\n")

    def put_cells(self, table, cells):
        self.out.write(json.dumps(["put", table, [[c.decode() for c in cell] for cell in cells]])
                       + "\n")

    def close(self):
        self.out.close()


def replay(folder):
    """Rebuild the store state from every recorded call, in any order."""
    hashes, docs, cells, calls = {}, {}, {}, 0
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        for line in open(path):
            kind, target, payload = json.loads(line)
            calls += 1
            if kind == "hset":
                hashes.setdefault(target, {}).update(payload)
            elif kind == "index":
                for doc_id, body in payload:
                    docs[(target, doc_id)] = body
            else:
                for row, fam, qual, val in payload:
                    cells[(target, row, fam, qual)] = val
    return hashes, docs, cells, calls


@pytest.fixture()
def store_dir(spark):
    folder = new_work_path(spark, "fake-store").replace("file:", "")
    os.makedirs(folder)
    return folder
