"""Uniform, deterministic sampling from a table of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, xxhash64

from backlot.functions.draws import random_int
from backlot.operators.joins import lookup
from backlot.operators.numbering import add_row_numbers

_SAMPLE_INDEX_COL = "_ticket"


@dataclass(frozen=True)
class SamplingPool:
    """A table whose rows are numbered once, so that sampling is an equi-join on a random index."""

    tickets: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> SamplingPool:
        """Build a pool from a keyed table. Samples depend on its keys, not on its physical layout."""
        return cls(*add_row_numbers(df, [key], _SAMPLE_INDEX_COL))

    def pick(self, df: DataFrame, random_bits: Column) -> DataFrame:
        """Add the columns of one sampled pool row to each row, or nulls if the pool is empty."""
        indexed_df = df.withColumn(
            _SAMPLE_INDEX_COL, random_int(random_bits, 1, max(self.size, 1))
        )
        return lookup(indexed_df, self.tickets, _SAMPLE_INDEX_COL).drop(
            _SAMPLE_INDEX_COL
        )

    def pick_several(
        self, df: DataFrame, random_bits: Column, min_samples: int, max_samples: int
    ) -> DataFrame:
        """Sample a uniformly random number of pool rows for each row, with replacement, numbered by ``slot``.

        Returns no rows if the pool is empty.
        """
        slots = F.slice(
            sequence(lit(1), lit(max_samples)),
            1,
            random_int(random_bits, min_samples, max_samples).cast("int"),
        )
        exploded_df = df.where(lit(self.size > 0)).withColumn("slot", explode(slots))
        return self.pick(exploded_df, xxhash64(random_bits, "slot"))
