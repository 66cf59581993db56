"""Small helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """The stretches of consecutive equal ``values``."""
    if len(values):
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*ends) for ends in pairwise([0, *changes.tolist(), len(values)])
        )


def iter_text_chunks(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``size`` bytes, to bound working memory."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return iter_equal_runs((np.cumsum(lengths) - lengths) // size)


def to_list_array(parts: Sequence[np.ndarray]) -> pa.ListArray:
    """One Arrow list for each of one or more arrays of the same type."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The finalizer of the SplitMix64 generator, with its published shifts and multipliers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
