"""Pass rows to NumPy in size-bounded Arrow batches and pack large arrays for shuffling."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    find_runs,
    stable_argsort,
)
from tripmart.llm.text import TextBatch, binary_array

MEBIBYTE = 1 << 20
# Per-row overhead added to the payload size, so tables of empty payloads stay bounded too.
_ROW_BYTES = 16


def byte_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEBIBYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in chunk_slices(byte_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def annotate_batches(
    docs: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    max_bytes: int = MEBIBYTE,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that ``compute_columns`` returns for each batch, without a shuffle.

    ``added_ddl`` declares the new columns, which replace input columns with the same names.
    Input columns listed in ``dropped`` are also removed.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_schema = docs.drop(*added_schema.names, *dropped).schema
    passthrough_cols = passthrough_schema.names
    output_cols = passthrough_schema.names + added_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, max_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *compute_columns(batch)],
                output_cols,
            )

    return docs.mapInArrow(
        append_columns, StructType(passthrough_schema.fields + added_schema.fields)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by the integer ``key_col`` so that no key is split across tables.

    Each table holds at most ``max_bytes`` of ``payload_col``, unless it contains only one key.
    """
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        if table.num_rows:
            starts, counts = find_runs(table[key_col].to_numpy())
            bytes_per_key = np.add.reduceat(
                byte_lengths(table[payload_col]) + _ROW_BYTES, starts
            )
            *complete_chunks, last_chunk = chunk_slices(bytes_per_key, max_bytes)
            offsets = lengths_to_offsets(counts)
            yield from (
                table[offsets[chunk.start] : offsets[chunk.stop]]
                for chunk in complete_chunks
            )
            pending_batches = table[offsets[last_chunk.start] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable, wrapping it as Spark miscounts method arguments."""
    return groups.applyInArrow(lambda table: func(table), schema)


def apply_per_cogroup(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Run cogrouped ``applyInArrow`` with any callable, wrapped as in ``apply_per_group``."""
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: func(left_table, right_table), schema
    )


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of about ``shard_bytes`` needed for the ``text`` column."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def block_schema(*fields: str) -> str:
    """Return the DDL schema of the rows produced by ``to_blocks``."""
    return ", ".join(
        ["target long", "origin long", *(f"{field} binary" for field in fields)]
    )


def to_blocks(origin: int, targets: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack parallel arrays into one row per target, preserving element order within each.

    This avoids the overhead of shuffling a full Spark row for every element.
    """
    order = stable_argsort(targets)
    starts, counts = find_runs(targets[order])
    offsets = lengths_to_offsets(counts)
    packed = {
        name: binary_array(arr[order], offsets * arr.itemsize)
        for name, arr in fields.items()
    }
    block_targets = targets[order[starts]].astype(np.int64)
    return pa.table(
        {
            "target": block_targets,
            "origin": np.full_like(block_targets, origin),
            **packed,
        }
    )


def from_blocks(blocks: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one binary field of ``blocks`` into a flat array of ``dtype``."""
    return TextBatch.of(blocks[field]).data.view(dtype)


def block_origins(blocks: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Return the ``origin`` of each element unpacked by ``from_blocks``."""
    counts = byte_lengths(blocks[field]) // np.dtype(dtype).itemsize
    return np.repeat(blocks["origin"].to_numpy(), counts)
