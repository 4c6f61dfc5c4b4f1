"""Batched writers to key-value, search and wide-column stores.

Each writer runs ``foreachPartition``: one client per partition, rows sent
in batches of ``batch_size``, the client closed after the last batch.  The
client comes from a factory so any driver library can be plugged in (and a
fake one in tests).  Payloads are keyed (a hash field, a document id, a
cell), so a retried task or a replayed batch overwrites the same entries and
leaves the store unchanged.

Client protocol, per store:

* hash store:   ``hset_many(name: str, mapping: dict[str, str])``
* search index: ``bulk_index(index: str, docs: list[tuple[str, dict]])``
* wide table:   ``put_cells(table: str, cells: list[tuple[bytes, bytes, bytes, bytes]])``

and ``close()`` for all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row

from eventlens.session import ship_package


def _batches(rows: Iterator[Row], size: int) -> Iterable[list[Row]]:
    while True:
        batch = list(islice(rows, size))
        if not batch:
            return
        yield batch


def _for_each_batch(df: DataFrame, factory: Callable[[], object], batch_size: int,
                    send: Callable[[object, list[Row]], None]) -> None:
    ship_package(df.sparkSession)

    def per_partition(rows: Iterator[Row]) -> None:
        client = factory()
        try:
            for batch in _batches(iter(rows), batch_size):
                send(client, batch)
        finally:
            client.close()

    df.foreachPartition(per_partition)


def write_hash_fields(df: DataFrame, factory: Callable[[], object],
                      batch_size: int = 1000) -> None:
    """Write ``(hash_name, field, value)`` rows as hash fields."""
    def send(client, batch):
        by_name: dict[str, dict[str, str]] = {}
        for r in batch:
            by_name.setdefault(r["hash_name"], {})[r["field"]] = r["value"]
        for name, mapping in by_name.items():
            client.hset_many(name, mapping)

    _for_each_batch(df.select("hash_name", "field", "value"), factory, batch_size, send)


def index_documents(df: DataFrame, factory: Callable[[], object], index: str = "sensor",
                    id_col: str = "doc_id", batch_size: int = 500) -> None:
    """Bulk-index one document per row; ``id_col`` becomes the document id."""
    fields = [c for c in df.columns if c != id_col]

    def send(client, batch):
        client.bulk_index(index, [(str(r[id_col]), {f: r[f] for f in fields}) for r in batch])

    _for_each_batch(df, factory, batch_size, send)


def put_wide_cells(df: DataFrame, factory: Callable[[], object], table: str = "sensor_temp",
                   batch_size: int = 500) -> None:
    """Put ``(row_key, family, qualifier, value)`` rows as UTF-8 encoded cells."""
    def send(client, batch):
        client.put_cells(table, [tuple(str(r[c]).encode("utf-8") for c in
                                       ("row_key", "family", "qualifier", "value"))
                                 for r in batch])

    _for_each_batch(df.select("row_key", "family", "qualifier", "value"), factory, batch_size,
                    send)
