"""Batching and chunking helpers that keep task memory from growing with the input size."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_CHARS = 1 << 19
_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast("large_binary")
    )


def chunk_text(text: str, chunk_size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` between words into one or more chunks of about ``chunk_size`` characters."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive ``items``, ending each batch once it reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def row_ranges(texts: pa.Array, target_bytes: int = CHUNK_CHARS) -> Iterator[slice]:
    """Yield consecutive row slices that each hold about ``target_bytes`` bytes of text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return starmap(
        slice, pairwise([*run_starts(end_offsets // target_bytes).tolist(), len(texts)])
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` to about ``target_rows`` rows without splitting a group."""
    carryover: list[pa.RecordBatch] = []
    for chunk in batch_by_size(filter(len, batches), len, target_rows):
        table = pa.Table.from_batches(carryover + chunk)
        is_last = sum(map(len, chunk)) < target_rows
        split = (
            len(table)
            if is_last
            else run_starts(*(table[key].to_numpy() for key in keys))[-1]
        )
        carryover = table.slice(split).to_batches() if split < len(table) else []
        if split:
            yield table.slice(0, split)
    if carryover:
        yield pa.Table.from_batches(carryover)


def list_array(
    values: np.ndarray, lengths: np.ndarray, nulls: pa.Array | None = None
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=nulls)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert ``matrix`` to an Arrow array with one list per row."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
