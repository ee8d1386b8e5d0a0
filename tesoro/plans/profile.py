"""Data catalogue: what every column of the banking tables holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import PUBLISHED, read_table

#: Column types that a profile describes, and the field of a value's struct that holds each.
KINDS = {"string": "text", "bigint": "whole", "double": "real", "date": "day"}


def _value(name: str, kind: str, position: int) -> Column:
    """The column's value in the field of its type; all fields are NULL where it is missing."""
    value = F.nanvl(F.col(name), F.lit(None).cast("double")) if kind == "double" else F.col(name)
    return F.struct(F.lit(position).alias("column"),
                    *((value if k == kind else F.lit(None).cast(k)).alias(field) for k, field in KINDS.items()))


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a table, from a single scan.

    Each row is laid out as one value per column. Equal values of a column are counted first, partly before the
    shuffle, so a common value costs one row per task and no task holds all values of a column. The counts of
    distinct values are then added up per column. Columns of other types than text, whole number, double and date
    are left out.
    """
    columns = [(k, c, t) for k, (c, t) in enumerate(df.dtypes) if t in KINDS]
    listed = df.sparkSession.createDataFrame(columns, "column int, column_name string, data_type string")
    # A scanning task may read many rows, and their distinct values would all be in its memory. Rows are dealt by
    # hash, as dealing them in turn would sort each task's rows.
    dealt = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *(c for _, c, _ in columns))
    values = dealt.select(F.explode(F.array(*(_value(c, t, k) for k, c, t in columns))).alias("v")).select("v.*")
    counted = values.groupBy("column", *KINDS.values()).agg(F.count(F.lit(1)).alias("n"))
    there = reduce(lambda a, b: a | b, (F.col(f).isNotNull() for f in KINDS.values()))
    untrimmed = (F.col("text") == "") | F.col("text").startswith(" ") | F.col("text").endswith(" ")
    number = F.coalesce(F.col("whole").cast("double"), "real")
    found = counted.groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~there, F.col("n"))).alias("missing"), F.count_if(there).alias("distinct_values"),
        F.sum(F.when(untrimmed, F.col("n"))).alias("untrimmed"), F.min(number).alias("min_number"),
        F.max(number).alias("max_number"), F.min("day").alias("min_date"), F.max("day").alias("max_date"))
    count = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return listed.join(found, "column", "left").select(
        F.lit(name).alias("table_name"), "column_name", "data_type", count("rows"), count("missing"), count("distinct_values"),
        F.when(F.col("data_type") == "string", F.coalesce("untrimmed", F.lit(0))).alias("untrimmed"),
        "min_number", "max_number", "min_date", "max_date")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, distinct, smallest and largest values of every column of the five banking tables."""
    return reduce(DataFrame.unionByName, (profile_table(read_table(spark, base_dir, t), t) for t in PUBLISHED))


def column_profile_sql(schemas: dict[str, list[tuple[str, str]]]) -> str:
    """Reference query: one plain aggregate per column; ``schemas`` lists name and type of each table's columns."""
    parts = []
    for table, columns in schemas.items():
        for name, kind in columns:
            there = f"CASE WHEN NOT isnan({name}) THEN {name} + 0.0 END" if kind == "double" else name
            number = f"CAST(MIN({there}) AS DOUBLE), CAST(MAX({there}) AS DOUBLE)" if kind in ("bigint", "double") else "NULL, NULL"
            day = f"MIN({name}), MAX({name})" if kind == "date" else "CAST(NULL AS DATE), CAST(NULL AS DATE)"
            text = f"COUNT(*) FILTER ({name} = '' OR {name} LIKE ' %' OR {name} LIKE '% ')" if kind == "string" else "NULL"
            parts.append(f"SELECT '{table}', '{name}', '{kind}', COUNT(*), COUNT(*) - COUNT({there}), "
                         f"COUNT(DISTINCT {there}), {text}, {number}, {day} FROM {table}")
    names = ("table_name, column_name, data_type, rows, missing, distinct_values, untrimmed, min_number, max_number, "
             "min_date, max_date")
    return f"SELECT * FROM ({' UNION ALL '.join(parts)}) AS p ({names})"
