"""Persist iterative job state to shared storage as rows of compressed integer arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.session import using_setting
from tripmart.sources.filesystem import escape_glob


def compress_array(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, omitting all-zero leading planes."""
    values = values.astype("<u8")
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    header = np.array([width, len(values)], "<i8").tobytes()
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def decompress_array(table: pa.Table, column: str) -> np.ndarray:
    """Decompress the array stored as the only non-null value of ``column``."""
    (compressed,) = table[column].drop_null().to_pylist()
    width, length = np.frombuffer(compressed, "<i8", 2)
    planes = np.frombuffer(
        pa.decompress(compressed[16:], width * length, "zstd"), np.uint8
    )
    values = np.zeros((length, 8), np.uint8)
    for byte_idx, plane in enumerate(planes.reshape(width, length)):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()


def compressed_row(part: int, **arrays: np.ndarray) -> pa.Table:
    return pa.table(
        {"part": [part], **{name: [compress_array(a)] for name, a in arrays.items()}}
    )


def compressed_schema(*array_names: str) -> str:
    """Return the DDL schema of the rows built by ``compressed_row``."""
    return ", ".join(["part long", *(f"{name} binary" for name in array_names)])


def flat_map_rows(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Map each row of a state table to zero or more output rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from func(pa.table(batch.slice(row, 1))).to_batches()

    return df.mapInArrow(map_batches, schema)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted as soon as a write completes."""
    return using_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory, delete its shuffle files, and read it back."""
    spark = df.sparkSession
    # These rows are large, and by default Parquet buffers 100 rows before checking the page size.
    writer = df.write.option("parquet.page.size.row.check.min", 1)
    with eager_shuffle_cleanup(spark):
        writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))
