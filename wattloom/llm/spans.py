"""Locate regex matches using only built-in Spark functions.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    ceil,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from wattloom.llm.columns import bind

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of ``pattern``, then drops those that fail ``check``.

    The pattern must not match the empty string. Increment ``revision`` whenever the check changes.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    revision: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the pattern or the revision does."""
        return f"{self.kind}-{self.revision}-{hashlib.sha256(self.pattern.encode()).hexdigest()[:12]}"

    def spans(self, text: Column) -> Column:
        matches = find_matches(text, self.pattern)
        valid_matches = (
            F.filter(matches, lambda match: self.check(match["value"]))
            if self.check
            else matches
        )
        return transform(
            valid_matches,
            lambda match: make_span(self.kind, match["start"], match["end"]),
        )


def make_span(kind: str, start: Column, end: Column) -> Column:
    return struct(lit(kind).alias("kind"), start.alias("start"), end.alias("end"))


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end`` and ``value``, plus the text since the previous match (``before``)."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            bind(segment_lengths, _prefix_sums),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
            ),
        )

    return bind(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: bind(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        ),
    )


def merge_spans_by_start(span_arrays: Sequence[Column]) -> Column:
    """Merge span arrays into one array sorted by start. Ties keep their input order."""
    return array_sort(
        concat(*span_arrays), lambda left, right: left["start"] - right["start"]
    )


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums from per-block totals, which avoids quadratic time on texts with very many matches."""
    block_size = ceil(sqrt(size(numbers) + 1)).cast("int")
    block_starts = sequence(lit(1), block_size * block_size, block_size)
    totals = transform(
        block_starts, lambda start: array_sum(F.slice(numbers, start, block_size))
    )

    def prefix_sum_at(i: Column, totals: Column) -> Column:
        full_blocks = (i / block_size).cast("int")
        return array_sum(F.slice(totals, 1, full_blocks)) + array_sum(
            F.slice(numbers, full_blocks * block_size + 1, i % block_size + 1)
        )

    return bind(
        totals, lambda totals: transform(numbers, lambda _, i: prefix_sum_at(i, totals))
    )
