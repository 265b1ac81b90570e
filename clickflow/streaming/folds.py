"""Running state per key from user functions, for keys of any size.

A fold has three parts, like an aggregate: a state to start from, how rows
change a state, and how two states become one. Every task first folds the rows
it reads, whatever their keys; only these partial states are shuffled and merged
into the key's running state. So a key with a third of all rows is spread over
all tasks, and its last step sees a few states instead of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickflow.session import ship_package
from clickflow.streaming.runner import start_foreach_batch
from clickflow.streaming.sinks import compact_latest, latest_per_key, write_batch

# Keys whose partial states one task holds at once; it passes them on before it takes more.
KEYS_AT_ONCE = 50_000


class Fold(NamedTuple):
    """A user fold. States are tuples with the fields of ``schema``, such as ``puts long``.

    ``update`` gets a state and rows of its key, ``merge`` two states of one
    key; the result must not depend on how rows are split up or ordered, and
    merging ``start`` must change nothing. A key whose state is ``over`` after a
    batch is removed and starts anew with its next row.
    """

    schema: str
    start: tuple
    update: Callable[[tuple, pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    over: Callable[[tuple], bool] = lambda state: False


COUNT_ROWS = Fold("puts long", (0,), lambda state, rows: (state[0] + len(rows),), lambda one, other: (one[0] + other[0],))


def partial_states(fold: Fold, keys: list[str], names: list[str], chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold the rows of one task into one state per key, as rows of keys and state fields."""
    states: dict[tuple, tuple] = {}
    for chunk in chunks:
        for key, rows in chunk.groupby(keys, sort=False, dropna=False):
            key = tuple(None if pd.isna(part) else part for part in key)
            states[key] = fold.update(states.get(key, fold.start), rows)
        if len(states) >= KEYS_AT_ONCE:
            yield pd.DataFrame([(*key, *state) for key, state in states.items()], columns=[*keys, *names])
            states = {}
    yield pd.DataFrame([(*key, *state) for key, state in states.items()], columns=[*keys, *names])


def start_fold_by_key(rows: DataFrame, keys: list[str], fold: Fold, out: str, checkpoint: str,
                      trigger: str | None = None):
    """Fold each key's new rows into its running state, kept in the checkpoint.

    Keys with new rows are written to each batch's own folder under ``out``;
    read them with ``folded_states``.
    """
    ship_package(rows.sparkSession)
    key_type = T.StructType([rows.schema[key] for key in keys])
    state_type = T.StructType.fromDDL(fold.schema)

    def first(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return partial_states(fold, keys, state_type.names, chunks)

    def last(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        partial = (row for chunk in chunks for row in chunk[state_type.names].itertuples(index=False, name=None))
        merged = reduce(fold.merge, partial, tuple(state.get) if state.exists else fold.start)
        over = fold.over(merged)
        if over:
            if state.exists:
                state.remove()
        else:
            state.update(merged)
        yield pd.DataFrame([(*key, *merged, over)], columns=[*keys, *state_type.names, "removed"])

    partial_type = T.StructType([*key_type, *state_type])
    folded = rows.mapInPandas(first, partial_type).groupBy(*keys).applyInPandasWithState(
        last, T.StructType([*partial_type, T.StructField("removed", T.BooleanType())]), state_type,
        "update", GroupStateTimeout.NoTimeout)
    return start_foreach_batch(folded, lambda df, bid: write_batch(df, out, bid), checkpoint, trigger, output_mode="update")


def stored_type(keys: str, fold: Fold) -> T.StructType:
    return T.StructType.fromDDL(f"{keys}, {fold.schema}, removed boolean")


def folded_states(spark: SparkSession, out: str, keys: str, fold: Fold) -> DataFrame:
    """The running state of every key that has not been removed; ``keys`` names their types too."""
    names = T.StructType.fromDDL(keys).names
    return latest_per_key(spark, out, stored_type(keys, fold), names, removed="removed").drop("removed")


def compact_states(spark: SparkSession, out: str, keys: str, fold: Fold, upto: int | None = None) -> int | None:
    """Put the states of all batches up to ``upto`` into one snapshot, without removed keys."""
    names = T.StructType.fromDDL(keys).names
    return compact_latest(spark, out, stored_type(keys, fold), names, upto, removed="removed")
