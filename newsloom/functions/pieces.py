"""Documents of Arrow batches, a few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# A parsed document takes many times its size in Python objects, so only so many are held at once.
PIECE = 100


def in_pieces(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    """The values of all batches in order, in lists of at most ``PIECE``, however many rows a batch has."""
    for batch in batches:
        for start in range(0, len(batch), PIECE):
            yield batch.slice(start, PIECE).to_pylist()
