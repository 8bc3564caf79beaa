"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Cells of a matrix that are held at once.
CELLS = 1 << 20


def matrices(batch: pa.RecordBatch, column: str, largest: float = np.inf,
             size: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of ``batch``'s usable rows, each with its vectors as one matrix.

    Rows are usable when their vector is not null or empty and holds neither
    nulls nor numbers that are not finite or beyond ``largest`` in size.  Vectors of
    different lengths come in different runs; ``size`` leaves only one length."""
    lengths = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist() if size is None else [size]:
        same = np.flatnonzero(lengths == length)
        step = max(1, CELLS // length)
        for i in range(0, len(same), step):
            part = batch.take(pa.array(same[i:i + step]))
            cells = part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            cells = cells.reshape(-1, length)
            usable = (np.abs(cells) <= min(largest, np.finfo(np.float64).max)).all(axis=1)
            if usable.all():
                yield part, cells
            elif usable.any():
                yield part.filter(pa.array(usable)), cells[usable]
