"""File ingestion with a declared schema: files that do not fit are rejected whole.

Each file's schema is read from its Parquet footer inside a task
(``mapInPandas`` over the file listing), so checking many files is spread over
the cluster and no data page is read for the check.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Ship this module's code with the task function, so Python workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark type names and the Arrow type names that store them in Parquet.
ARROW_NAMES = {
    "string": {"string", "large_string"},
    "date": {"date32[day]", "date32"},
    "double": {"double"},
    "bigint": {"int64"},
    "int": {"int32"},
    "boolean": {"bool"},
    "timestamp": {"timestamp[us, tz=UTC]", "timestamp[ns, tz=UTC]", "timestamp[ms, tz=UTC]"},
}


def _file_schema(path: str):
    import pyarrow.parquet as pq
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pq.read_schema(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    with filesystem.open_input_file(inner) as handle:
        return pq.read_schema(handle)


def _checker(expected: list[tuple[str, str]]):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reasons = []
            for path in batch["path"]:
                try:
                    schema = _file_schema(path)
                except Exception as exc:  # an unreadable footer rejects the file
                    reasons.append(f"unreadable: {type(exc).__name__}")
                    continue
                found = {f.name: str(f.type) for f in schema}
                if set(found) != {n for n, _ in expected}:
                    reasons.append("columns: " + ",".join(sorted(found)))
                    continue
                bad = [n for n, t in expected if found[n] not in ARROW_NAMES.get(t, {t})]
                reasons.append("types: " + ",".join(bad) if bad else None)
            yield pd.DataFrame({"path": batch["path"], "reason": reasons})
    return check


def check_files(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """(path, reason) per Parquet file under ``source``; reason is NULL when the file fits ``schema``."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "true").load(source).select("path"))
    expected = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return listing.mapInPandas(_checker(expected), "path string, reason string")


def read_fitting(spark: SparkSession, source: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows of the fitting files with ``source_file``, rejected files with their reason)."""
    checked = check_files(spark, source, schema).cache()
    accepted = [r[0] for r in checked.where(F.col("reason").isNull()).select("path").collect()]
    rejected = checked.where(F.col("reason").isNotNull())
    if not accepted:
        empty = spark.createDataFrame([], schema).withColumn("source_file", F.lit(None).cast("string"))
        return empty, rejected
    rows = spark.read.schema(schema).parquet(*accepted)
    return rows.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("source_file")), rejected
