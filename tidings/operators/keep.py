"""Persisting intermediate tables that a plan reads more than once, with a scope that
releases them: a stream's micro-batch keeps its own tables only until its output is written,
so a stream that runs for months does not pile up cached blocks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_SCOPES: list[list[DataFrame]] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist `df` (memory, spilling to disk; recomputed from its lineage if an executor is
    lost) and register it with the innermost open scope, if any."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _SCOPES:
        _SCOPES[-1].append(kept)
    return kept


@contextmanager
def released() -> Iterator[None]:
    """Unpersist every table kept inside the block when it ends."""
    _SCOPES.append([])
    try:
        yield
    finally:
        for df in _SCOPES.pop():
            df.unpersist()
