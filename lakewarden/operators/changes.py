"""Apply captured changes to get the current state of a table.

Snapshot rows (``r``), inserts (``c``), updates (``u``) and deletes (``d``)
become the table as it stands now: per key, the change with the highest
sequence wins, and a winning delete removes the key.

The winner is picked with ``max_by`` in a keyed aggregate. ``max_by`` is
combinable, so Spark reduces each key to one row on the map side before the
shuffle: a key rewritten millions of times (a stuck writer) costs one row per
map task in the exchange, not millions. Copies of a message are identical and
cannot change the winner, so no de-duplication pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_changes(changes: DataFrame, key: str, columns: Sequence[str],
                  sequence: Sequence[str] = ("kafka_offset", "kafka_partition"),
                  op_col: str = "op", delete_op: str = "d",
                  keep_sequence_as: str | None = None) -> DataFrame:
    """Current rows of a table from its decoded changes.

    ``columns`` are the table's columns (the key included); rows with a NULL
    key are ignored. ``keep_sequence_as`` names an output column holding the
    winning change's first sequence column.
    """
    order = F.struct(*[F.col(c) for c in sequence])
    payload = F.struct(*[F.col(c) for c in columns], F.col(op_col).alias("_op"),
                       F.col(sequence[0]).alias("_seq"))
    latest = (changes.filter(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(payload, order).alias("_last")))
    out = [F.col(f"_last.{c}").alias(c) for c in columns]
    if keep_sequence_as:
        out.append(F.col("_last._seq").alias(keep_sequence_as))
    return (latest.filter(~F.col("_last._op").eqNullSafe(F.lit(delete_op)))
            .select(*out))
