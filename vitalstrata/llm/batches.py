"""Shared helpers for operators that run Python on executors: code distribution and Arrow batch processing."""

import io
import os
import zipfile
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from vitalstrata.sources.files import Folder
from vitalstrata.sources.scratch import create_scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "vitalstrata-tasks.zip"
_SLICE_BYTES = 2 * 2**20


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per application. When run from a zip, it is already available."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_path in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(source_path.relative_to(_PACKAGE.parent)), source_path.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark))
    folder.publish(_ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_ARCHIVE}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def equal_value_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(values)])
        )


def slice_by_size(
    sizes: np.ndarray, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each, keeping working arrays small regardless of batch size."""
    return equal_value_slices((np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes)


def slice_by_text_size(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of ``texts``."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying ``slice_by_text_size`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_size(batch["text"], slice_bytes)
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Lazily yield the UTF-8 bytes of each text."""
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
