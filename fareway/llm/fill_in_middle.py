"""Fill-in-the-middle training texts: a middle part is moved behind what surrounds it.

Texts are handled as the joined bytes of a batch.  Every byte of a part moves by the same
distance, so the changes of that distance, summed up, give each byte its new place.
The same distances undo the move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.sources.tables import read_table

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_LEAD = (_BYTES & 0xC0) != 0x80


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts, closed by the end of the last."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.string())


def token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes begin a token: a run of ASCII letters, or any other character."""
    letter = _LETTER[data]
    starts = _LEAD[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return starts


def places(lengths: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The new layout of texts whose prefix, middle and suffix have these lengths.

    Returns each byte's new place, where each new text starts (closed by the end), and where
    the marks of prefix, suffix and middle stand in the texts that have them.
    """
    prefix, middle, suffix = lengths.T
    cut = form != PLAIN
    offsets = np.append(0, np.cumsum(lengths.sum(1) + 9 * cut))
    start, second = offsets[:-1], form == SUFFIX_FIRST
    at = np.stack([np.where(cut, start + 3 + second * (suffix + 3), start),
                   np.where(cut, start + 9 + prefix + suffix, start + prefix),
                   np.where(cut, start + 3 + ~second * (prefix + 3), start + prefix + middle)], 1).ravel()
    was = np.append(0, np.cumsum(lengths))
    change = np.zeros(was[-1] + 1, np.int64)
    np.add.at(change, was[:-1], np.diff(at - was[:-1], prepend=0))
    marks = at.reshape(-1, 3)[cut][:, [0, 2, 1]] - 3
    return np.arange(was[-1]) + np.cumsum(change[:-1]), offsets, marks


def batches_of(batches: Iterator[pa.RecordBatch], text: str, limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(ends):
            stop = max(at + 1, int(np.searchsorted(ends, limit + (ends[at - 1] if at else 0), "right")))
            yield batch.slice(at, stop - at)
            at = stop


def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches, "text"):
        data, offsets = joined(batch["text"])
        form = np.array(batch["form"].to_pylist(), object)
        starts = token_starts(data, offsets)
        first = np.append(0, np.cumsum(starts))[offsets]
        n = np.diff(first)
        cuts = np.sort(np.stack([batch[c].to_numpy() % (n + 1) for c in ("one", "other")], 1), axis=1)
        at = np.append(np.flatnonzero(starts), len(data))[first[:-1, None] + cuts]
        edges = np.column_stack([offsets[:-1], at, offsets[1:]])
        place, moved, marks = places(np.diff(edges), form)
        output = np.empty(moved[-1], np.uint8)
        output[place] = data
        for mark, where in zip(MARKS.values(), marks.T):
            output[where[:, None] + np.arange(3)] = np.frombuffer(mark.encode(), np.uint8)
        characters = np.diff(np.append(0, np.cumsum(_LEAD[data]))[edges])
        plain = form == PLAIN
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], pa.array(n), batch["form"], pa.array(characters[:, 0], mask=plain),
             pa.array(characters[:, 1], mask=plain), texts(output, moved)],
            ["doc", "n", "form", "prefix_chars", "middle_chars", "output"])


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches_of(batches, "output"):
        data, offsets = joined(batch["output"])
        form = np.array(batch["form"].to_pylist(), object)
        size, cut = np.diff(offsets), form != PLAIN
        lengths = np.zeros((len(form), 3), np.int64)
        lengths[~cut, 0] = size[~cut]
        # The parts hold no mark, so those found in a cut text are its own three.
        found = np.flatnonzero((data[:-2] == ord("<")) & np.isin(data[1:-1], list(b"PSM")) & (data[2:] == ord(">")))
        owner = np.searchsorted(offsets, found, "right") - 1
        own = found[cut[owner] & (found + 3 <= offsets[owner + 1])].reshape(-1, 3)
        first, second, middle = (np.diff(np.column_stack([own, offsets[1:][cut]])) - 3).T
        swapped = form[cut] == SUFFIX_FIRST
        lengths[cut] = np.column_stack([np.where(swapped, second, first), middle, np.where(swapped, first, second)])
        place, _, _ = places(lengths, form)
        restored = texts(data[place], np.append(0, np.cumsum(lengths.sum(1))))
        yield pa.RecordBatch.from_arrays([*batch.columns, restored], [*batch.schema.names, "restored"])


def fill_in_middle(documents: DataFrame, document: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Cut each text in three and put the middle last, behind marks.

    Both cuts fall between tokens (a run of ASCII letters, or any other character), at places
    drawn from the id and ``seed``, so reruns agree.  ``psm`` texts read ``<P>`` prefix ``<S>`` suffix
    ``<M>`` middle; ``suffix_first_percent`` of the cut texts are ``spm``, with the suffix in front.
    ``plain_percent`` of all texts, empty ones and those that already hold a mark stay as they are.

    Result: document, n (tokens), form, prefix_chars and middle_chars (null where
    plain), output; one row per input row.  A null text is an empty one; rows that
    share an id draw the same numbers.  Other columns are ignored.
    """
    rows = documents.select(F.col(document).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit(""))), 256)
    one, other, keep, order = (F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (keep % 100 >= 100 - plain_percent), PLAIN)
            .when(order % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    drawn = rows.select("doc", "text", form.alias("form"), one.alias("one"), other.alias("other"))
    result = StructType([drawn.schema["doc"]])
    for name, kind in (("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output", "string")):
        result = result.add(name, kind)
    return drawn.mapInArrow(scatter, result).withColumnRenamed("doc", document)


def restore_middle(moved: DataFrame) -> DataFrame:
    """Add ``restored``, the text that ``output`` was made from, worked out from ``output`` and ``form`` alone."""
    return moved.mapInArrow(gather, StructType([*moved.schema]).add("restored", "string"))


def document_fill_in_middle(spark: SparkSession, data: str) -> DataFrame:
    """Digests of every stored document's fill-in-the-middle text and of the text restored from it."""
    moved = fill_in_middle(read_table(spark, data, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    return restore_middle(moved).withColumn("restored_sha256", F.sha2("restored", 256)).drop("output", "restored")
