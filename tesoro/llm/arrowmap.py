"""Append a computed column to a frame, batch by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


#: Rows handled and handed back at a time; whole batches of long texts would take much memory on both sides.
PART_ROWS = 1000


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that the frame does not use yet, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def add_struct(df: DataFrame, name: str, fields: str, make: Callable[[], Callable[[pa.RecordBatch], list]],
               drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the struct column ``name``.

    ``make`` runs once per task and returns the function that turns a batch into
    the arrays of the struct's ``fields``. Columns in ``drop`` are read by it but
    not passed on.
    """
    kept = [f for f in df.schema.fields if f.name not in drop]
    kind = _parse_datatype_string(fields)
    names = kind.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for at in range(0, whole.num_rows, PART_ROWS):
                batch = whole.slice(at, PART_ROWS)
                made = pa.StructArray.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x
                                                   for x in compute(batch)], names=names)
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), made],
                                                 names=[*(f.name for f in kept), name])
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, StructType([*kept, StructField(name, kind)]))
