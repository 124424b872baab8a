"""Column expressions for text spans: arrays of (kind, start, end) in code points, end exclusive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    call_function,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from filmstrata.llm.frames import unnest_with_text

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding re-evaluation per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling, in O(n log n) operations."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(powers, array, scan_step)

    return let(values, scan)


def regex_spans(
    text: Column, kind: str, pattern: str, group: int, min_length: int
) -> Column:
    """Return spans of leftmost non-overlapping matches with `group` length >= `min_length`."""
    regex = lit(pattern)
    matches = zip_with(
        regexp_extract_all(text, regex, 0),
        regexp_extract_all(text, regex, group),
        lambda full_match, capture: struct(
            length(full_match).alias("length"),
            (length(capture) >= min_length).alias("valid"),
        ),
    )

    def to_span(match: Column, end: Column) -> Column:
        start = (end - match["length"]).alias("start")
        return when(
            match["valid"], struct(lit(kind).alias("kind"), start, end.alias("end"))
        )

    def locate_matches(all_matches: Column) -> Column:
        steps = zip_with(
            split(text, regex), all_matches, lambda gap, m: length(gap) + m["length"]
        )
        spans = zip_with(all_matches, prefix_scan(steps, lambda a, b: a + b), to_span)
        return when(size(all_matches) > 0, array_compact(spans)).otherwise(F.array())

    return let(matches, locate_matches)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    items = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(items, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[KIND]`. Overlapping spans share one placeholder."""
    by_start = array_sort(
        transform(spans, lambda s: struct(s["start"], s["end"], s["kind"]))
    )

    # UTF-32 uses four bytes per code point, so it can be sliced by offset without scanning.
    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        part = substr(utf32, start * 4 + 1, (end - start) * 4)
        return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

    def apply_masks(utf32: Column, sorted_spans: Column) -> Column:
        max_ends = prefix_scan(array_prepend(sorted_spans["end"], 0), greatest)

        def render_segment(span: Column, cursor: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span.isNull(), slice_utf32(utf32, cursor, shiftright(length(utf32), 2))
            ).when(
                span["start"] >= cursor,
                concat(slice_utf32(utf32, cursor, span["start"]), placeholder),
            )

        return array_join(zip_with(sorted_spans, max_ends, render_segment), "")

    sorted_spans = by_start.cast("array<struct<start:int,end:int,kind:string>>")
    masked = let(
        encode(text, "UTF-32"),
        lambda utf32: let(sorted_spans, lambda s: apply_masks(utf32, s)),
    )
    return when(size(spans) > 0, masked).otherwise(text)


def mask_documents(df: DataFrame) -> DataFrame:
    """Unnest the documents in the `row` struct, masking their `spans` in the text."""
    return unnest_with_text(df, mask_spans(col("row.text"), col("spans")))
