"""Per-row array and string expressions that avoid quadratic cost in the input length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    decode,
    encode,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it for each array element."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substrings for an array of ``(start, end)`` zero-based code point offsets, with an exclusive end.

    ``substring`` would rescan the text from the start for every span; fixed-width UTF-32 allows random access.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = encoded.substr(
            4 * span["start"].cast("int") + 1,
            4 * (span["end"] - span["start"]).cast("int"),
        )
        return decode(concat(lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )
