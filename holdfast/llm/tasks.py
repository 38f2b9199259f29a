"""Run NumPy code over texts inside Spark tasks, in cache-sized chunks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.sources.files import Files
from holdfast.sources.scratch import application_folder

CHUNK_BYTES = 1 << 20

# Spark's default 64 MB batch is buffered several times, in the JVM and in each Python worker.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

type Columns = Mapping[str, np.ndarray | pa.Array | list]

_shipped_apps: set[str] = set()
_lock = threading.Lock()


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def blocks(
        self, block_bytes: int, overlap: int
    ) -> Iterator[tuple[int, "Texts", slice]]:
        """Split the data into blocks to bound memory usage, even for very large texts.

        Yields each block's start offset, the texts clipped to the block plus ``overlap`` bytes on
        either side, and the slice that locates the block within that padded data.
        """
        for start in range(0, max(len(self.data), 1), block_bytes):
            low = max(start - overlap, 0)
            high = start + block_bytes + overlap
            padded_block = Texts(
                self.data[low:high], np.clip(self.offsets, low, high) - low
            )
            yield start, padded_block, slice(start - low, start - low + block_bytes)


def iter_text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield chunks of about ``chunk_bytes`` without splitting texts. Nulls are read as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        bounds = offsets[start : end + 1]
        yield slice(start, end), Texts(
            bytes(memoryview(data)[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )
        start = end
        # Arrow's pool otherwise retains freed memory, which adds up across an executor's workers.
        pa.default_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless it is configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _lock:
        if spark.sparkContext.applicationId in _shipped_apps:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.write(source, source.relative_to(package_dir.parent))
            path = (
                f"{application_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
            )
            Files(spark, path).create(path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _shipped_apps.add(spark.sparkContext.applicationId)


def arrow_function(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that Spark evaluates once, however often its result is referenced."""
    prepare_workers(SparkSession.active())
    return arrow_udf(function, return_type).asNondeterministic()


def map_texts(
    text_col: Column | str, kernel: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to a text column, producing one ``return_type`` value per text."""

    def apply_kernel(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts) for _, texts in iter_text_chunks(column)]
        )

    return arrow_function(apply_kernel, return_type)(text_col)


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel``, which yields output columns by name, to each Arrow batch of ``df``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in kernel(batch):
                yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one list per input array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
