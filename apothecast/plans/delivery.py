"""Concurrent writes for the many small tables in a report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from apothecast.session import run_concurrently
from apothecast.sources.store import Store


def deliver(
    store: Store, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return them as read back from the store."""

    def build_and_write(name: str) -> DataFrame:
        return store[name].replace(builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                store.spark, [partial(build_and_write, name) for name in builders]
            ),
        )
    )
