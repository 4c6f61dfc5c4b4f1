"""User-defined aggregate and per-partition resource operators.

Python runs here only where the user function is the feature: a registered
aggregate and a map that holds an external resource per partition.  Both
move data as Arrow batches, never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from eventlens.session import ship_package


@F.pandas_udf(DoubleType())
def mean_of_parts(sums: pd.Series, counts: pd.Series) -> float:
    """Aggregate: combine partial ``(sum, count)`` accumulators into a mean."""
    total = counts.sum()
    return float(sums.sum() / total) if total else float("nan")


@F.pandas_udf(DoubleType())
def mean_of_values(values: pd.Series) -> float:
    """Aggregate: the mean of the values of one group."""
    return float(values.mean()) if len(values.dropna()) else float("nan")


def register_mean_aggregates(spark: SparkSession, prefix: str = "udaf") -> tuple[str, str]:
    """Register the two aggregates for SQL as ``{prefix}_mean`` and ``{prefix}_mean_merge``."""
    direct, merge = f"{prefix}_mean", f"{prefix}_mean_merge"
    spark.udf.register(direct, mean_of_values)
    spark.udf.register(merge, mean_of_parts)
    return direct, merge


# Mean per key through the registered aggregate.  The accumulate step is a
# native partial aggregate over (key, slice), so a hot key is summed in
# parallel; the user aggregate then merges at most `parts` accumulators per
# key.
MEAN_BY_KEY_SQL = """
SELECT {key}, {merge}(part_sum, part_count) AS avg_temp
FROM (
  SELECT {key}, pmod(seq, {parts}) AS part,
         sum({value}) AS part_sum, count({value}) AS part_count
  FROM {table}
  GROUP BY {key}, pmod(seq, {parts})
)
GROUP BY {key}
"""


def mean_by_key_udaf(spark: SparkSession, readings: DataFrame, key: str = "id",
                     value: str = "temperature", parts: int = 64,
                     view: str = "udaf_readings") -> DataFrame:
    """Mean of ``value`` per key through the registered user aggregate."""
    ship_package(spark)
    _, merge = register_mean_aggregates(spark)
    readings.createOrReplaceTempView(view)
    return spark.sql(MEAN_BY_KEY_SQL.format(key=key, value=value, parts=int(parts),
                                            table=view, merge=merge))


class ProjectingResource:
    """Example per-partition resource: projects record batches to columns.

    A real resource (a client connection, a model, a lookup file) opens in
    ``__enter__`` and closes in ``__exit__``; ``process`` handles one batch.
    """

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)
        self.rows = 0

    def __enter__(self) -> "ProjectingResource":
        return self

    def __exit__(self, *exc) -> None:
        self.rows = 0

    def process(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        self.rows += batch.num_rows
        return batch.select(self.columns)


def map_with_resource(df: DataFrame, factory: Callable[[], object], schema: StructType | str
                      ) -> DataFrame:
    """Map each partition through a resource opened once and closed after its last row.

    ``factory()`` returns a context manager whose value has
    ``process(pyarrow.RecordBatch) -> pyarrow.RecordBatch``.  The output
    does not depend on how rows are partitioned.
    """
    ship_package(df.sparkSession)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with factory() as resource:
            for batch in batches:
                yield resource.process(batch)

    return df.mapInArrow(per_partition, schema)
