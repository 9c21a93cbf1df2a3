"""Answers per row from whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def answered(frame: DataFrame, inputs: list[str], answer: Callable[..., dict[str, list]], fields: str) -> DataFrame:
    """Put the columns ``fields`` in the place of ``inputs``.

    ``answer`` gets the inputs of a batch as lists and returns a list for each field.  All other
    columns, of whatever type, pass through as they are.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in frame.columns if c not in inputs]
    types = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = answer(*(batch[c].to_pylist() for c in inputs))
            new = [pa.array(found[f.name], f.type) for f in types]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, *types.names])

    return frame.mapInArrow(run, StructType([*frame.select(*kept).schema, *added]))
