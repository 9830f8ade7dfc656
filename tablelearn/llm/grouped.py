"""Groups of rows inside a sorted partition, without one Python call of Spark per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of a sorted partition, each whole even where batches part it."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = batch[by].to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1)))) if len(batch) else []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield batch.iloc[start:end]
        rest = batch.iloc[starts[-1]:] if len(starts) else None
    if rest is not None:
        yield rest
