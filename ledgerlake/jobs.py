"""Finding a job by query name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import streaming
from ledgerlake.plans import approx, baskets, customers, documents, film_links, film_search, hotel, loading, model, normalize, quality, refresh, retail, rooms, sales, theaters

_MODULES = (retail, customers, baskets, hotel, documents, film_search, film_links, quality, loading, normalize, refresh, sales, rooms, theaters, approx, model)


def job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The entry point of query ``name``: a function of (spark, data folder)."""
    for module in _MODULES:
        fn = getattr(module, f"{name}_job", None)
        if fn is not None:
            return fn
    fn = getattr(streaming, name, None) if name.startswith("stream_") else None
    if fn is None:
        raise KeyError(f"no query named {name!r}")
    return fn


def names() -> list[str]:
    """All query names."""
    found = [n[: -len("_job")] for m in _MODULES for n in dir(m) if n.endswith("_job")]
    found += [n for n in streaming.__all__ if n.startswith("stream_")]
    return sorted(found)
