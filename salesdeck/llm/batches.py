"""Arrow batches in pieces of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 8 << 20  # bytes of text handled at once; a longer text is a piece of its own


def pieces(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that column ``text`` holds about ``PIECE`` bytes in each."""
    for batch in batches:
        if not len(batch):
            continue
        size = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(size // PIECE)) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            yield batch.slice(low, high - low)
