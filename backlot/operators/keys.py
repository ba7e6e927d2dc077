"""Filter a large table to the rows referenced by a small batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, lit, octet_length

from backlot.operators.columns import ColumnNames, as_list
from backlot.operators.joins import semi_join
from backlot.sources.scratch import materialize_with_metrics

MAX_IN_LIST_KEYS = 100
BROADCAST_KEY_BYTES = 16 << 20

_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class KeySet:
    """The distinct keys of a batch, with the cheapest lookup strategy for their measured size.

    Small sets are pushed down as an IN filter, so the scan can skip files and pages. Larger sets are broadcast, which
    still avoids shuffling the table. The largest use a regular join. All strategies return the same rows.
    """

    keys: DataFrame
    scan_filter: Column

    @classmethod
    def of(cls, rows: DataFrame, columns: ColumnNames) -> KeySet:
        """Build a key set from the given columns, excluding keys that contain a null."""
        size_bytes = F.sum(
            octet_length(concat_ws("", *as_list(columns))) + _BYTES_PER_ROW
        )
        keys, metrics = materialize_with_metrics(
            rows.select(columns).dropna().distinct(), count=count("*"), size=size_bytes
        )
        if (metrics["size"] or 0) > BROADCAST_KEY_BYTES:
            return cls(keys, lit(True))
        if metrics["count"] > MAX_IN_LIST_KEYS:
            return cls(broadcast(keys), lit(True))
        return cls(
            broadcast(keys),
            col(keys.columns[0]).isin([key[0] for key in keys.collect()]),
        )

    def found_in(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match a key in this set. The key columns must have the same names."""
        return semi_join(table.where(self.scan_filter), self.keys, self.keys.columns)
