"""Array literals and binary search over them."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Sequence[Any], element_type: DataType) -> Column:
    """Build an array literal as a single expression, regardless of its length. Mappings represent structs."""
    json_text = json.dumps(list(values), default=str)
    return from_json(lit(json_text), ArrayType(element_type), {"mode": "FAILFAST"})


def count_at_most(
    sorted_values: Sequence[Any], element_type: DataType, value: Column
) -> Column:
    """Count the elements less than or equal to ``value`` by binary search. ``sorted_values`` must be ascending."""
    if not sorted_values:
        return lit(0)
    sorted_array = array_literal(sorted_values, element_type)
    strides = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(lit(strides), lit(0), advance)
