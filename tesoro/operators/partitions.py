"""Replace whole partitions of a stored table, also those that no longer have rows.

Dynamic partition overwrite leaves a partition alone when nothing is written to it. Partitions
in scope that still hold a file from before the write are therefore overwritten once more,
with an empty file. The table holds nothing but its rows, so any reader can use it. A
replacement that was stopped is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize, path_exists

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _empty(rows: DataFrame, column: str, value: str, path: str) -> None:
    none = rows.sparkSession.createDataFrame([], rows.drop(column).schema)
    none.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def _files(spark: SparkSession, path: str, schema: StructType, column: str) -> DataFrame:
    """(partition, file) of every stored file with rows; reads no column."""
    return spark.read.schema(schema).parquet(path).select(column, F.col("_metadata.file_path").alias("file")).distinct()


def replace_partitions(rows: DataFrame, column: str, scope: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the partitions whose values are in ``scope``; others stay as they are.

    Rows are dealt out by partition, but adaptive execution splits a large partition over several tasks.
    """
    spark, schema = rows.sparkSession, rows.schema
    before = None
    if path_exists(spark, path):
        wanted = scope.select(F.col(column).cast(schema[column].dataType).alias(column)).distinct()
        before = materialize(_files(spark, path, schema, column).join(wanted, column, "left_semi"), "replaced_files")
    else:
        _empty(rows, column, NO_VALUE, path)
    (rows.hint("rebalance", F.col(column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    if before is not None:
        left = _files(spark, path, schema, column).join(before.select("file"), "file", "left_semi")
        for row in left.select(F.col(column).cast("string")).distinct().collect():
            _empty(rows, column, row[0] or NO_VALUE, path)


def read_partitions(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of a table written by ``replace_partitions``."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
