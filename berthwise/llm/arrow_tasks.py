"""Run a Python function on every Arrow batch of a DataFrame, inside its tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from berthwise import session

#: Rows per Arrow batch.  Whole texts travel in these batches, so this bounds
#: what one Python worker holds at a time.
BATCH_ROWS = "1000"


def prepare(df: DataFrame) -> None:
    """Ship the package to the executors and keep Arrow batches small."""
    spark = df.sparkSession
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, list]], schema: str | T.StructType
) -> DataFrame:
    """``function`` turns each batch into columns (name to values) of ``schema``."""
    return map_stream(df, lambda batches: map(function, batches), schema)


def map_stream(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, list]]], schema: str | T.StructType
) -> DataFrame:
    """Like ``map_batches``, for functions that carry state from batch to batch."""
    prepare(df)
    spark_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            arrays = [pa.array(columns[f.name], type=f.type, from_pandas=True) for f in arrow_schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)
