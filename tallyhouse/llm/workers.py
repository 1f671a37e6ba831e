"""Helpers for running vectorized code in Spark's Python workers on bounded Arrow batch slices."""

from __future__ import annotations

import io
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.sources.paths import resolve_hadoop_path, qualify_path
from tallyhouse.sources.scratch import new_folder

Values = np.ndarray | pa.Array | list
BatchFunction = Callable[[pa.RecordBatch], Sequence[Values]]

# Process text in slices of about this size to keep intermediate arrays small.
_SLICE_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * _SLICE_BYTES

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def map_text_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Map batch slices, sized by their ``text`` column, to the columns of ``schema``."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"]):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Values], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that computes one value per text."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type) for row_slice in slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Map each group to the columns of ``schema``. The caller must bound the group size."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.table(list(func(batch)), schema=output_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return slices of whole texts, each exceeding ``slice_bytes`` by less than one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    ]


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this library's code in its Python workers.

    Spark's default batch of 10,000 documents uses tens of megabytes on both the JVM and Python
    sides of every task, so a smaller batch size is set unless one is already configured. If the
    executors cannot import the library, it is shipped to them once through the shared directory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _prepare_lock:
        if (
            spark.sparkContext not in _prepared_contexts
            and not _executors_have_library(spark)
        ):
            spark.sparkContext.addPyFile(_write_package_archive(spark))
        _prepared_contexts.add(spark.sparkContext)


def _executors_have_library(spark: SparkSession) -> bool:
    package_name = _PACKAGE_DIR.name

    def pass_if_importable(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch for batch in batches if find_spec(package_name))

    return bool(
        spark.range(0, 1, 1, 1).mapInArrow(pass_if_importable, "id long").collect()
    )


def _write_package_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, new_folder(spark, "library") + ".zip")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    return path
