"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its lambdas reference it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal, passing it to the JVM in a single call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. ``sorted_array`` must be in ascending order."""
    bits = F.ceil(F.log2(F.size(sorted_array) + 2)).cast("int")
    strides = F.slice(
        constant_array([2**bit for bit in range(30, -1, -1)], "int"), -bits, bits
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(sorted_array, count + stride) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def or_empty(text: Column | str) -> Column:
    """Replace null values in ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))
