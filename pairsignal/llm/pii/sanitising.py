"""Annotate and redact PII entities and revealing terms in documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.llm.common.expressions import bind, named_struct, prefix_scan
from pairsignal.llm.common.rows import row_key, text_or_empty, unique_column_name
from pairsignal.llm.pii.detectors import (
    DETECTORS,
    Detector,
    detected_spans,
    find_matches,
    make_span,
)
from pairsignal.llm.pii.disclosure import TERM_PATTERN, distinct_terms
from pairsignal.operators.joins import broadcast_if_small, fits_broadcast
from pairsignal.sources.scratch import materialize

# Maximum number of frequent terms to broadcast when the full table of revealing terms is too large to broadcast.
MAX_COMMON_TERMS = 200_000
_BLOCK_CHARS = 1024


def with_spans(
    docs: DataFrame,
    terms: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add a sorted array of each text's spans, with ``start``, ``end``, ``kind`` and ``replacement`` fields.

    The array holds the detector spans, plus a span of kind ``term`` for each ``revealing_terms`` match outside them.
    Terms are marked in every document, since they disclose the entity even where it isn't mentioned. A null or empty
    text has no spans. All rows are preserved regardless of id, and an existing ``spans_col`` column is overwritten.
    """
    key = row_key(id_col, text_col)
    text = text_or_empty(text_col)
    words = docs.select(key.alias("key"), F.explode(distinct_terms(text)).alias("term"))
    replacement_map = F.map_from_entries(F.collect_set(F.struct("term", "replacement")))
    matches = materialize(
        _filter_by_terms(words, terms)
        .groupBy("key")
        .agg(replacement_map.alias("replacements"))
    )
    key_col, map_col = (unique_column_name(docs, name) for name in matches.columns)
    joined = docs.join(
        broadcast_if_small(matches.toDF(key_col, map_col)),
        key == F.col(key_col),
        "left",
    )
    spans = bind(
        detected_spans(text, detectors),
        lambda base_spans: _add_term_spans(
            base_spans, text, F.col(map_col), len(detectors)
        ),
    )
    return joined.withColumn(spans_col, spans).drop(key_col, map_col)


def sanitise(
    docs: DataFrame,
    terms: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact every span found by ``with_spans``, preserving all rows and columns. Null texts remain null."""
    spans_col = unique_column_name(docs, "spans")
    annotated = with_spans(docs, terms, detectors, id_col, text_col, spans_col)
    return annotated.withColumn(
        text_col, redact(F.col(text_col), F.col(spans_col))
    ).drop(spans_col)


def redact(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in a text. Overlapping spans are merged and use the first span's replacement."""

    def replace_spans(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Slice from fixed-size blocks, because Spark scans a string from its start to find a character offset.
            first = (start / _BLOCK_CHARS).cast("int")
            last = (end / _BLOCK_CHARS).cast("int")
            block_text = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return block_text.substr(start % _BLOCK_CHARS + 1, end - start)

        def build_segment(span: Column, prev_end: Column) -> Column:
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), span.replacement),
            )

        prefix = F.array_join(
            F.zip_with(spans, _max_preceding_end(spans), build_segment), ""
        )
        return F.concat(prefix, F.substr(text, F.array_max(spans.end) + 1))

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return F.when(F.size(spans) > 0, bind(text_blocks, replace_spans)).otherwise(text)


def _filter_by_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Inner join ``words`` to ``terms``. Frequent terms (most rows and all hot keys) are joined without a shuffle."""
    terms = terms.select("term", "replacement")
    if fits_broadcast(terms):
        return words.join(F.broadcast(terms), "term")
    # At most MAX_COMMON_TERMS counts can exceed total / MAX_COMMON_TERMS, which bounds the broadcast size.
    counts = materialize(words.groupBy("term").count())
    is_common = (
        F.col("count") > (counts.agg(F.sum("count")).first()[0] or 0) / MAX_COMMON_TERMS
    )
    common_terms = F.broadcast(
        materialize(counts.filter(is_common).select("term").join(terms, "term", "left"))
    )
    rare_matches = words.join(common_terms, "term", "anti").join(terms, "term")
    return (
        words.join(common_terms, "term")
        .filter("replacement IS NOT NULL")
        .unionByName(rare_matches)
    )


def _add_term_spans(
    base_spans: Column, text: Column, replacements: Column, priority: int
) -> Column:
    def to_span(match: Column) -> Column:
        return make_span(
            match,
            priority,
            "term",
            F.try_element_at(replacements, F.lower(match.value)),
        )

    def drop_covered_terms(spans: Column) -> Column:
        entries = F.zip_with(
            spans,
            _max_preceding_end(spans),
            lambda span, prev_end: named_struct(own=span, covered=prev_end),
        )
        return F.filter(
            entries,
            lambda entry: (entry.own.priority < priority)
            | (entry.own.end > entry.covered),
        ).own

    term_spans = F.filter(
        F.transform(find_matches(text, TERM_PATTERN), to_span),
        lambda span: span.replacement.isNotNull(),
    )
    return F.when(replacements.isNull(), base_spans).otherwise(
        bind(F.sort_array(F.concat(base_spans, term_spans)), drop_covered_terms)
    )


def _max_preceding_end(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of all preceding spans."""
    return F.slice(
        prefix_scan(F.array_prepend(spans.end, 0), F.greatest), 1, F.size(spans)
    )
