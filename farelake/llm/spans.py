"""Finding, listing and replacing stretches of a text, with built-in functions only.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``. Positions count code points from 0 and the
end is exclusive. ``rank`` is the place of its detector in a list, so spans sort by start and then by kind as listed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from farelake.functions.arrays import bind_once, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Detector:
    """A pattern for one kind of span. Its leftmost non-overlapping matches count, less those that fail ``accept``.

    ``clue`` is a cheap test that every text with a match passes, and that spares other texts the search.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None
    clue: Callable[[Column], Column] | None = None


def span(start: Column, end: Column, rank: int, kind: Column, value: Column) -> Column:
    """A span from its parts."""
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        kind.alias("kind"),
        value.alias("value"),
    )


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """The spans of all detectors in a non-null text, in order."""
    return sort_array(
        concat(
            *(_matches(text, detector, rank) for rank, detector in enumerate(detectors))
        )
    )


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return array_join(
        transform(
            spans, lambda one: concat_ws(":", one["kind"], one["start"], one["end"])
        ),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """The text with each of the sorted spans replaced by ``replacement(span, characters that it removes)``.

    Where spans overlap, a later one replaces only what the earlier ones have left of it.
    """

    def rebuild(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK), wide.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def up_to_end_of(one: Column, at: Column) -> Column:
            done = coalesce(get(reach, at - 1), lit(0))
            start = greatest(one["start"], done)
            return when(
                one["end"] > done,
                concat(between(done, start), replacement(one, one["end"] - start)),
            )

        return concat(
            array_join(transform(spans, up_to_end_of), ""),
            between(array_max(reach), length(text)),
        )

    # In UTF-32 a position is found at once. In the string itself, every span would count from the beginning.
    rebuilt = bind_once(
        encode(make_valid_utf8(text), "UTF-32"),
        lambda wide: bind_once(
            prefix_scan(spans["end"], greatest), lambda reach: rebuild(wide, reach)
        ),
    )
    return when(size(spans) > 0, rebuilt).otherwise(text)


def _matches(text: Column, detector: Detector, rank: int) -> Column:
    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(found))
        ends = prefix_scan(
            zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            found,
            ends,
            lambda match, end: span(
                end - length(match), end, rank, lit(detector.kind), match
            ),
        )
        return when(size(found) > 0, spans)

    spans = bind_once(regexp_extract_all(text, lit(detector.pattern), 0), locate)
    if detector.accept:
        spans = F.filter(spans, lambda one: detector.accept(one["value"]))
    return coalesce(
        when(detector.clue(text), spans) if detector.clue else spans, array()
    )
