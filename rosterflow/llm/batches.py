"""What tasks on Arrow batches share: reading sorted batches group by group, and memory kept between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa


_kept: dict[tuple[Callable[[str], Any], str], Any] = {}


def kept(make: Callable[[str], Any], name: str) -> Any:
    """``make(name)``, kept in this Python process for later tasks.

    Spark's Python workers outlive a job. Only the latest object is kept, so one job's memory is
    free again when the next one needs its own.
    """
    if (make, name) not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[make, name] = make(name)
    return _kept[make, name]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, with the n + 1 bounds of their groups.

    The rows must come with equal values of the integer column ``key`` next to each other.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield _bounded(held, key)
            held = []
        if len(changes):
            last = int(changes[-1])
            yield _bounded([*held, batch.slice(0, last)], key)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield _bounded(held, key)


def _bounded(held: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
