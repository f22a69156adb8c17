"""Ordered per-key folds over sorted partitions.

Some rules decide each row from the state left by the rows before it (the
last kept pageview, the stored idempotency record, a throttled clock).  They
are not expressible with ``lag`` because the state skips dropped rows.  The
fold here hash-partitions by the key, sorts each partition by key and order
(Spark's external sort, so it spills instead of holding a group), and streams
the sorted Arrow batches through a small per-row step function that keeps
only the current key's state.  Memory per task is one batch plus one state,
however large a single key's group is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_fold(df: DataFrame, keys: list[str], order: list[str], step: Callable,
                 out_schema: str, init: Callable[[], object]) -> DataFrame:
    """Run ``step(state, row) -> (state, output_tuple)`` over each key's rows in order.

    ``row`` is a tuple of ``df.columns`` values; ``init()`` builds a fresh
    state at each key change.  Output rows follow ``out_schema``.
    """
    cols = df.columns
    key_pos = [cols.index(k) for k in keys]
    out_names = [f.split()[0] for f in out_schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = object()
        state = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False, name=None):
                key = tuple(row[i] for i in key_pos)
                if key != current_key:
                    current_key, state = key, init()
                state, emitted = step(state, row)
                out.append(emitted)
            yield pd.DataFrame(out, columns=out_names)

    sorted_df = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInPandas(run, out_schema)
