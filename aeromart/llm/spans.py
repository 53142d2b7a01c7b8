"""Find, format and mask text spans using built-in Spark functions.

A span has a `kind`, a `start` and an exclusive `end`. Offsets are zero-based and count code points.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.llm.expressions import bind, prefix_scan

LEFT_CONTEXT_CHARS = 64


def find_matches(text: Column, pattern: str, group: int = 0, needs: str = "") -> Column:
    """Return the leftmost non-overlapping matches, each with `start`, `end`, `value` and `lead`.

    `value` is the capture `group`, and `lead` is the left context, reaching back at most to the
    previous match. Texts without the literal `needs` are skipped. The pattern must not match the
    empty string. Null text has no matches.

    Spark does not expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, idx: F.length(F.get(gaps, idx)) + F.length(match)
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        with_end_offsets = F.zip_with(
            prefix_scan(lengths, operator.add),
            values,
            lambda end, value: F.struct(end.alias("end"), value.alias("value")),
        )

        def add_start_and_context(match: Column, idx: Column) -> Column:
            match = match.withField(
                "start", match["end"] - F.length(F.get(matches, idx))
            )
            return match.withField(
                "lead", F.right(F.get(gaps, idx), F.lit(LEFT_CONTEXT_CHARS))
            )

        return F.transform(with_end_offsets, add_start_and_context)

    def locate_if_matched(matches: Column) -> Column:
        located = bind(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, located)

    located_matches = bind(
        F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched
    )
    return F.coalesce(F.when(text.contains(needs), located_matches), F.array())


def span(kind: Column, offsets: Column) -> Column:
    """Build a span of `kind` from the `start` and `end` fields of the `offsets` struct."""
    return F.struct(
        kind.alias("kind"), offsets["start"].alias("start"), offsets["end"].alias("end")
    )


def sort_spans(spans: Column, kinds: list[str]) -> Column:
    """Sort `spans` by start offset, breaking ties by the order of `kinds`."""

    def with_sort_key(s: Column) -> Column:
        rank = F.array_position(F.lit(kinds), s["kind"])
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format `spans` as a string like `email:0:7,ip:9:16`."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def masked(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a tag like `[EMAIL]`. `spans` must be sorted by start offset.

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """

    def replace_spans(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(s: Column, idx: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, idx - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
            return F.when(
                s["start"] >= previous_end,
                F.concat(slice_text(previous_end, s["start"]), tag),
            )

        suffix = slice_text(F.element_at(running_max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    masked_text = bind(
        F.split(text, ""),
        lambda characters: bind(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)
