"""Folds: a user's functions that sum up the rows of a key and merge two such results.

As results can be merged, every task first folds the rows that it has, and
only one small row for each task and key is shuffled.  A key with most of all
rows is therefore folded by all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from sluice.session import ship_package

#: Keys whose results a task holds at most.
HELD_KEYS = 100_000


class Fold(NamedTuple):
    """What to keep for each ``key``: ``start`` makes it from rows of one key, ``merge`` joins two of them.

    Both return a tuple of the columns in ``state``, a schema string.  The
    order in which results are merged must not matter.
    """

    key: str
    state: str
    start: Callable[[pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]


def partly_folded(rows: DataFrame, fold: Fold) -> DataFrame:
    """The key and state columns, with at least one row for each key that a partition holds."""
    ship_package(rows.sparkSession)
    key_type = rows.schema[fold.key].dataType.simpleString()
    schema = f"{fold.key} {key_type}, {fold.state}"
    names = rows.sparkSession.createDataFrame([], schema).columns

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}
        for frame in frames:
            for key, group in frame.groupby(fold.key, sort=False):
                state = fold.start(group)
                held[key] = fold.merge(held[key], state) if key in held else state
            if len(held) > HELD_KEYS:
                yield pd.DataFrame([(key, *state) for key, state in held.items()], columns=names)
                held = {}
        if held:
            yield pd.DataFrame([(key, *state) for key, state in held.items()], columns=names)

    return rows.mapInPandas(run, schema)


def merged(fold: Fold) -> Callable[[DataFrame], DataFrame]:
    """How a :class:`~sluice.streaming.memory.KeyedTable` of states combines rows."""

    def combine(rows: DataFrame) -> DataFrame:
        names = [c for c in rows.columns if c not in (fold.key, "batch", "bucket")]

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            last = None
            for frame in frames:
                done = []
                for key, batch, bucket, *state in frame[[fold.key, "batch", "bucket", *names]].itertuples(index=False, name=None):
                    if last is not None and last[0] == key:
                        last = (key, max(last[1], batch), bucket, *fold.merge(last[3:], tuple(state)))
                    else:
                        if last is not None:
                            done.append(last)
                        last = (key, batch, bucket, *state)
                if done:
                    yield pd.DataFrame(done, columns=[fold.key, "batch", "bucket", *names])
            if last is not None:
                yield pd.DataFrame([last], columns=[fold.key, "batch", "bucket", *names])

        ordered = rows.select(fold.key, "batch", "bucket", *names).sortWithinPartitions(fold.key)
        return ordered.mapInPandas(run, ordered.schema)

    return combine


def host_errors(lines: pd.DataFrame) -> tuple:
    """Number of error lines and the latest of them, by arrival and then by id."""
    last = lines.sort_values(["ingested_at", "line_id"]).iloc[-1]
    return len(lines), last["line"], last["ingested_at"], last["line_id"]


def merged_host_errors(a: tuple, b: tuple) -> tuple:
    return (a[0] + b[0], *max(a[1:], b[1:], key=lambda latest: latest[1:]))


HOST_ERRORS = Fold("host", "n_errors bigint, last_error_line string, last_error_at timestamp, last_id bigint", host_errors, merged_host_errors)
