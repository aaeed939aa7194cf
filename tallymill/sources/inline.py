"""Create small DataFrames from driver-side rows, such as job arguments and fitted model summaries."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_arrow_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_inline_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame (one task, one output file), using Arrow so no Python worker is needed."""
    return spark.createDataFrame(
        pa.Table.from_batches([build_arrow_batch(rows, ddl_to_arrow_schema(schema))])
    ).coalesce(1)
