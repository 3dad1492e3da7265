"""Column expressions over arrays and spans that scale near-linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UTF32_BOM = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as running sums or maxima.

    The stride doubles at each step (Hillis-Steele), so the cost is O(n log n).
    """

    def step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        max_power = F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_power), items, step)

    return bind_once(values, scan)


def cumulative_sum(values: Column) -> Column:
    """Return the running sums of an array."""
    return prefix_scan(values, lambda acc, x: acc + x)


def span(start: Column, end: Column) -> Column:
    """Build a zero-based, half-open range of code points."""
    return F.struct(start.alias("start"), end.alias("end"))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract the text of each span. Fixed-width UTF-32 avoids counting code points per span."""

    def extract(utf32: Column, bounds: Column) -> Column:
        span_bytes = F.substring(
            utf32, bounds["start"] * 4 + 1, (bounds["end"] - bounds["start"]) * 4
        )
        return F.decode(F.concat(F.lit(UTF32_BOM), span_bytes), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract(utf32, s)),
    )
