"""Secret scanning that links the components of a credential, using only Spark SQL functions.

Strong matches are always reported. Weak matches, such as a short password, username or host, are common in ordinary
text, so they are reported only when a secret and an identifier or endpoint occur close together in the same scope.
The interval join that finds these pairs runs on each row's sorted matches, so scanning requires no shuffle.

Offsets are zero-based code point positions with exclusive ends. Null text has no spans.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    left,
    length,
    lit,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sluicebox.functions.arrays import count_below, let, prefix_scan

STRONG_KINDS = ("assign", "access", "hex")
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"(?i)({_SECRET_NAME_PATTERN}){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
)
# A scope ends at a blank line, a config section header or a dashed separator line.
_SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\]|---)"


class _Detector(NamedTuple):
    """A regex detector. ``kind_of`` classifies each match of ``pattern``, returning null to reject it.

    ``clue`` is an optional prefilter regex that must match every text containing a valid match. It starts with a
    character that is rare in prose, so it rejects most texts much faster than a pattern tried at every letter.
    """

    pattern: str
    kind_of: Callable[[Column], Column]
    clue: str | None = None


def _assignment_prefilter(name_pattern: str) -> str:
    return rf"""[:=](?<=(?i:{name_pattern}|["'\x20])[:=])"""


def _constant_kind(kind: str) -> Callable[[Column], Column]:
    return lambda match: lit(kind)


def _assignment_kind(match: Column) -> Column:
    value_length = length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
    return when(value_length >= 12, "assign").when(value_length >= 4, "password")


def _opaque_kind(match: Column) -> Column:
    return when(
        match.rlike("[A-Z]") & match.rlike("[a-z]") & match.rlike("[0-9]"), "opaque"
    )


_SECRET_DETECTORS = (
    _Detector(
        _ASSIGNMENT_PATTERN,
        _assignment_kind,
        _assignment_prefilter(_SECRET_NAME_PATTERN),
    ),
    _Detector(r"[0-9a-f]{16,}", _constant_kind("hex")),
    _Detector(
        rf"""(?i)p(?<![a-z]p)(?:wd|ass|assphrase){_ASSIGNMENT_OPERATOR_PATTERN}[^\s"';,]{{4,}}+""",
        _constant_kind("password"),
        _assignment_prefilter("pwd|pass|passphrase"),
    ),
    _Detector(r"://[^\s:/@]{1,64}+:[^\s/@]{1,128}+(?=@)", _constant_kind("password")),
    _Detector(
        r"[A-Za-z0-9+/](?<![A-Za-z0-9+/]{2})[A-Za-z0-9+/]{31,}+={0,2}",
        _opaque_kind,
        # Any digit in a 32-character base64 run has at least 16 base64 characters on one side.
        r"[0-9](?:[A-Za-z0-9+/]{16}|(?<=[A-Za-z0-9+/]{17}))",
    ),
)
_COMPLEMENT_DETECTORS = (
    _Detector(
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_OPERATOR_PATTERN}[\w.@+-]+",
        _constant_kind("user"),
    ),
    _Detector(
        rf"""(?i)\b[a-z][a-z0-9+]{{1,15}}://[^\s"'<>@]++(?!@)|@(?<=:[^\s/@]{{1,128}}@)[\w.:-]+"""
        rf"|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[\w.:/-]{{1,256}}+(?!@)|\b(?:\d{{1,3}}\.){{3}}\d{{1,3}}\b",
        _constant_kind("endpoint"),
    ),
)
_ACCESS_ID_DETECTOR = _Detector(r"AKIA[A-Z0-9]{14,}", _constant_kind("access"))


def scan_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``spans`` column by running ``find_secret_spans`` on the full text. Keep all rows, including duplicates."""
    return docs.withColumn("spans", find_secret_spans(col("text"), max_distance))


def redact_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Replace each group of overlapping spans in ``text`` with a placeholder, and update ``n_chars`` if present.

    Rows without spans, including those with null text, are unchanged.
    """
    text = col("text")
    redacted = let(
        find_secret_spans(text, max_distance),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans)),
    )
    redacted_df = docs.select(struct("*").alias("document"), redacted.alias("text"))
    updated_doc = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return redacted_df.select(inline(array(nvl2(text, updated_doc, "document"))))


def find_secret_spans(text: Column, max_distance: int = MAX_LINK_DISTANCE) -> Column:
    """Return an array of (kind, start, end) spans for all strong matches and any linked weak matches.

    Spans are sorted by start offset. On ties, strong kinds come first, in ``STRONG_KINDS`` order.
    """

    def select_spans(candidates: Column) -> Column:
        strong_indexes = transform(
            candidates,
            lambda match, index: when(match["kind"].isin(*STRONG_KINDS), index),
        )
        indexes = array_union(
            F.filter(strong_indexes, isnotnull),
            flatten(_interval_join(text, candidates, max_distance)),
        )
        return transform(sort_array(indexes), lambda index: _to_span(candidates[index]))

    return let(_find_all_candidates(coalesce(text, lit(""))), select_spans)


def find_credential_links(
    text: Column, max_distance: int = MAX_LINK_DISTANCE
) -> Column:
    """Return an array of linked span pairs, earlier span first. These explain why weak matches were reported."""

    def build_span_pairs(candidates: Column) -> Column:
        index_pairs = _interval_join(text, candidates, max_distance)
        return transform(
            index_pairs,
            lambda pair: transform(pair, lambda index: _to_span(candidates[index])),
        )

    return let(_find_all_candidates(coalesce(text, lit(""))), build_span_pairs)


def _to_span(candidate: Column) -> Column:
    return struct(*(candidate[name].alias(name) for name in ("kind", "start", "end")))


def _find_all_candidates(text: Column) -> Column:
    """Return all candidates, sorted. Most texts contain no secret and skip the user and endpoint detectors."""

    def run_detectors(detectors: tuple[_Detector, ...], is_secret: bool) -> Column:
        return concat(
            *(_run_detector(text, detector, is_secret) for detector in detectors)
        )

    def add_complements(secrets: Column) -> Column:
        return when(
            size(secrets) > 0,
            concat(secrets, run_detectors(_COMPLEMENT_DETECTORS, False)),
        ).otherwise(secrets)

    return sort_array(
        concat(
            let(run_detectors(_SECRET_DETECTORS, True), add_complements),
            _run_detector(text, _ACCESS_ID_DETECTOR, False),
        )
    )


def _run_detector(text: Column, detector: _Detector, is_secret: bool) -> Column:
    def to_candidate(match: Column) -> Column:
        kind = detector.kind_of(match["match"])
        rank = array_position(array(*map(lit, STRONG_KINDS), kind), kind)
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
        }
        return struct(
            *(value.alias(name) for name, value in fields.items()),
            lit(is_secret).alias("is_secret"),
        )

    if detector.clue:
        text = when(text.rlike(detector.clue), text).otherwise("")
    return F.filter(
        transform(_find_matches(text, detector.pattern), to_candidate),
        lambda candidate: isnotnull(candidate["kind"]),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (match, start, end), using a prefix sum of gap and match lengths."""

    def add_offsets(matches: Column) -> Column:
        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = F.slice(prefix_scan(lengths, operator.add), 1, size(matches))
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda match, end: struct(
                match.alias("match"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _interval_join(text: Column, candidates: Column, max_distance: int) -> Column:
    """Return index pairs that link a secret with an identifier or endpoint, in text order.

    The second candidate must start within ``max_distance`` of the end of the first. Binary search finds the
    candidates that start in that interval, which is clipped to the end of the scope.
    """

    def join(starts: Column, scope_breaks: Column) -> Column:
        def find_pairs(candidate: Column, index: Column) -> Column:
            limit = least(
                candidate["end"] + max_distance + 1,
                get(scope_breaks, count_below(scope_breaks, candidate["end"])),
            )
            first = count_below(starts, candidate["end"])
            nearby_indexes = transform(
                array_repeat(first, count_below(starts, limit) - first),
                lambda base, offset: base + offset,
            )
            linked_indexes = F.filter(
                nearby_indexes,
                lambda other: candidates[other]["is_secret"] != candidate["is_secret"],
            )
            return transform(linked_indexes, lambda other: array(index, other))

        return flatten(transform(candidates, find_pairs))

    scope_breaks = when(
        size(candidates) > 1, _find_matches(text, _SCOPE_BREAK_PATTERN)["start"]
    ).otherwise(array())
    return let(
        candidates["start"],
        lambda starts: let(scope_breaks, lambda breaks: join(starts, breaks)),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with the placeholder. Slices the text as fixed-width UTF-32 for constant-time offset lookups."""

    def replace_spans(utf32_text: Column, running_max_ends: Column) -> Column:
        def build_segment(end: Column, index: Column) -> Column:
            stop_byte = coalesce(get(spans, index + 1)["start"] * 4, length(utf32_text))
            segment = concat(
                encode(lit(PLACEHOLDER), "UTF-32"),
                substring(utf32_text, end * 4 + 1, stop_byte - end * 4),
            )
            return when(stop_byte >= end * 4, decode(segment, "UTF-32"))

        return concat(
            left(text, spans[0]["start"]),
            array_join(transform(running_max_ends, build_segment), ""),
        )

    return let(
        encode(text, "UTF-32"),
        lambda utf32_text: replace_spans(
            utf32_text, prefix_scan(spans["end"], greatest)
        ),
    )
