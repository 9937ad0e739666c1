"""Regex-based detection of PII entities and their spans in text."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsignal.llm.common.expressions import bind, named_struct, prefix_scan


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"),
    )


def _is_card_number(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit),
        F.lit(0),
        operator.add,
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class Detector:
    """Detects one entity type as the leftmost, non-overlapping matches of ``pattern`` that pass ``is_valid``.

    Invalid matches are dropped without retrying a shorter match. ``clue`` is a cheaper prefilter regex: only texts
    that match it are searched. Matches that ``identity`` normalises to the same value are the same entity.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull
    identity: Callable[[Column], Column] = F.lower


# Possessive quantifiers and lookbehinds keep time linear and stack depth constant on long runs, without changing matches.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _has_valid_octets),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", _is_phone_number, _extract_digits
    ),
)


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, exclusive ``end`` and ``value``. Offsets are zero-based, in code points."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        return F.zip_with(
            matches,
            ends,
            lambda value, end: named_struct(
                start=end - F.length(value), end=end, value=value
            ),
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def make_span(match: Column, priority: int, kind: str, replacement: Column) -> Column:
    """Convert a match to a span struct that sorts by ``start``, then by ``priority``."""
    return named_struct(
        start=match.start,
        priority=F.lit(priority),
        end=match.end,
        kind=F.lit(kind),
        replacement=replacement,
    )


def detected_spans(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return all detected spans, sorted by start and then detector order. Spans of different kinds may overlap."""

    def find_spans(priority: int, detector: Detector) -> Column:
        valid = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match.value),
        )
        tag = F.lit(f"[{detector.kind.upper()}]")
        return _apply_prefilter(
            text,
            detector,
            F.transform(
                valid, lambda match: make_span(match, priority, detector.kind, tag)
            ),
        )

    return F.sort_array(
        F.concat(*(find_spans(*entry) for entry in enumerate(detectors)))
    )


def extract_entity_hashes(
    text: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return the hashes of the distinct entities in a text."""

    def hash_entities(detector: Detector) -> Column:
        valid = F.filter(
            F.regexp_extract_all(text, F.lit(detector.pattern), 0),
            lambda value: detector.is_valid(value),
        )
        hashes = F.transform(
            valid,
            lambda value: F.xxhash64(F.lit(detector.kind), detector.identity(value)),
        )
        return _apply_prefilter(text, detector, hashes)

    return F.array_distinct(F.concat(*map(hash_entities, detectors)))


def _apply_prefilter(text: Column, detector: Detector, matches: Column) -> Column:
    return F.when(text.rlike(detector.clue), matches).otherwise(F.array())
