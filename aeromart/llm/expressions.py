"""String and array column expressions that stay fast on very long values."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def enumerate_char_class(characters: str) -> str:
    """List ASCII characters individually for a regex `[...]`; ranges are much slower in Java."""
    return "".join(
        char if char.isalnum() else f"\\x{ord(char):02x}" for char in characters
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def array_literal(values: list, data_type: str) -> Column:
    """Encode a large list as a single literal; `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(n log n) (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(item: Column, i: Column) -> Column:
            return F.when(i >= stride, combine(F.get(acc, i - stride), item)).otherwise(
                item
            )

        return F.transform(acc, combine_with_previous)

    return bind(
        values,
        lambda items: F.aggregate(_powers_of_two(F.size(items)), items, scan_step),
    )


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array, using binary search."""

    def search_step(count: Column, stride: Column) -> Column:
        can_advance = F.get(sorted_values, count + stride - 1) <= value
        return F.when(can_advance, count + stride).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))), F.lit(0), search_step
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
    )
