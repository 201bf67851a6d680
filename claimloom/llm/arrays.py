"""Convert between Arrow list columns and flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = Mapping[str, Any]


def flatten_lists(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(column))


def get_list_offsets(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Return each list's start offset in the ``flatten_lists`` output, followed by the total length."""
    return np.append(
        0, np.cumsum(np.asarray(pc.list_value_length(column).fill_null(0)))
    )


def build_list_array(
    values: np.ndarray | pa.Array | None, offsets: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``. If ``values`` is None, every list is empty."""
    if values is None:
        values = np.empty(0, np.int64)
        offsets = np.zeros_like(offsets)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
