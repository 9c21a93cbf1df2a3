"""JSON message codecs as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def encode_json(fields: dict[str, Column]) -> Column:
    """One JSON object per row; NULL (and NaN) fields are written as ``null``, never dropped."""
    cleaned = []
    for name, c in fields.items():
        cleaned.append(c.alias(name))
    return F.to_json(F.struct(*cleaned), {"ignoreNullFields": "false"})


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that it encodes as JSON ``null``."""
    return F.when(~F.isnan(c), c)


def is_json_object(text: Column) -> Column:
    """True when the text is a well-formed JSON object."""
    return F.json_object_keys(text).isNotNull()


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Typed struct read by field name; missing or wrongly typed fields become NULL.

    Callers test :func:`is_json_object` first: malformed text yields a struct of
    NULLs rather than an error.
    """
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})
