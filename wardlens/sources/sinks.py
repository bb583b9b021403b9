"""Writing results: declared-schema appends, partitioned tables, day folders.

Whole results go to a path of their own and never over an earlier table, so no
stale partition stays and nobody's table is deleted.  A caller switches to the
new path once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to ``schema`` by position, as an
    ``INSERT ... SELECT`` into a declared table does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not fit a table of {len(schema.fields)}")
    return df.select(
        *[F.col(f"`{src}`").cast(field.dataType).alias(field.name) for src, field in zip(df.columns, schema.fields)]
    )


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table of ``schema`` at ``path``, which must be new."""
    spark.createDataFrame([], schema).write.parquet(path)


def append_rows(df: DataFrame, schema: T.StructType, path: str) -> None:
    """Append ``df`` to the table at ``path``, converting types by position."""
    cast_by_position(df, schema).write.mode("append").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols`` to ``path``, which must be new.

    Rows are clustered by the partition columns first so each partition is
    written by few tasks instead of every task writing a file per partition.
    Adaptive execution splits a large partition among several tasks.
    """
    df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(path)


def read_table(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None) -> DataFrame:
    """The table at a path, or those at several; without rows it can only be read by its schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (checked through the Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
