"""Redact PII and the co-occurring terms that could still disclose it.

Follows Sanchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). Every identifier found in the corpus is a protected entity ``c``. With ``n`` as document
frequency, its information content is ``IC(c) = log(N / n(c))``, of which a nearby term ``t``
discloses ``PMI(c, t) = log(N n(c, t) / (n(c) n(t)))``. A term above the disclosure threshold is
generalized to its prefix, or removed if the prefix also exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskloom.llm.documents import (
    ROW_KEY,
    map_chunks,
    row_key,
    document_text,
    with_findings,
)
from riskloom.llm.personal_data import (
    PII_DETECTORS,
    PiiSpan,
    find_identifiers,
    may_contain_identifiers,
    redact,
)
from riskloom.llm.spans import (
    Spans,
    is_code_point_start,
    counts_to_bounds,
    iter_chunks,
    distinct_per_group,
    group_sums,
    mix64,
)
from riskloom.operators.joins import lookup_join
from riskloom.storage.scratch import materialize

SPAN_KINDS = (*PII_DETECTORS, "generalized", "removed")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
MENTIONS_TYPE = f"""array<struct<
    identifiers: {SPANS_TYPE},
    entities: array<struct<entity: bigint, terms: array<bigint>>>,
    words: array<struct<term: bigint, stem: bigint, start: int, end: int, general: string>>>>"""
STEM_BYTES = 3
# Size of the hash filter. Tasks count only terms that hash to the same slot as a candidate term.
FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term is a candidate if it occurs within ``window`` terms of the entity in at least
    ``min_texts`` distinct texts. It is flagged if it discloses more than the fraction
    ``max_disclosure`` of the entity's information content.

    Most people appear in only one text, where a word unique to that text, such as a surname, can
    re-identify them. Raising ``min_texts`` preserves harmless rare words but also such names.
    """

    window: int = 8
    min_texts: int = 1
    max_disclosure: float = 0.9


def find_sensitive_spans(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add or overwrite a ``spans`` column listing identifiers and the terms that disclose them.

    Each span has a ``kind`` from ``SPAN_KINDS``, ``start`` and exclusive ``end`` code point offsets,
    and a ``replacement``. Spans are sorted by start, then kind. If a disclosing term appears near
    the entity, all its occurrences in that document are flagged. Documents without identifiers,
    including null or empty texts, have no spans. No rows are dropped; duplicates each count toward
    the statistics and get the same spans. Texts are scanned without truncation, and empty input
    gives empty output.
    """
    return with_findings(
        docs,
        _find_spans_by_row(docs, policy),
        lambda spans: {"spans": F.coalesce(spans, F.array().cast(SPANS_TYPE))},
    )


def sanitize(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans from ``find_sensitive_spans`` in ``text``, keeping all rows and columns.

    Identifiers are replaced with placeholders such as ``[EMAIL]``. Texts without spans, including
    nulls, are unchanged.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            redact(text, [PiiSpan(**span) for span in row_spans]) if row_spans else None
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(results, pa.string())

    def rewrite_text(spans: Column) -> dict[str, Column]:
        return {
            "text": F.coalesce(
                redact_texts(F.when(spans.isNotNull(), document_text()), spans), "text"
            )
        }

    return with_findings(docs, _find_spans_by_row(docs, policy), rewrite_text)


def _find_spans_by_row(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    mentions_type = to_arrow_type(DataType.fromDDL(MENTIONS_TYPE))

    def find_mentions(texts: pa.Array) -> pa.Array:
        results = [[]] * len(texts)
        for row in np.flatnonzero(may_contain_identifiers(texts)):
            results[row] = _extract_mentions(texts[row : row + 1], policy.window)
        return pa.array(results, mentions_type)

    mentions = materialize(
        docs.select(*row_key(), F.inline(map_chunks(find_mentions, MENTIONS_TYPE)))
    )
    entities = mentions.select(*ROW_KEY, F.inline("entities"))
    pairs = entities.select(*ROW_KEY, "entity", F.explode("terms").alias("term"))
    disclosing_pairs = _find_disclosing_pairs(docs, entities, pairs, policy)
    disclosing_terms = (
        lookup_join(pairs, disclosing_pairs, ["entity", "term"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("term").alias("telling"))
    )
    deduped_mentions = mentions.select(*ROW_KEY, "identifiers", "words").dropDuplicates(
        list(ROW_KEY)
    )
    return deduped_mentions.join(disclosing_terms, list(ROW_KEY), "left").select(
        *ROW_KEY, _combine_spans()
    )


def _combine_spans() -> Column:
    """Merge ``identifiers`` and disclosing ``words`` (terms in ``telling``) into sorted spans."""

    def to_span(word: Column) -> Column:
        should_remove = F.array_contains("telling", word.stem)
        kind = F.when(should_remove, "removed").otherwise("generalized")
        return F.struct(
            kind,
            word.start,
            word.end,
            F.when(should_remove, "").otherwise(word.general),
        )

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(SPAN_KINDS)), span.kind)
        return F.struct(
            span.start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    disclosing_words = F.filter(
        "words", lambda word: F.array_contains("telling", word.term)
    )
    spans = F.concat(
        "identifiers", F.transform(disclosing_words, to_span).cast(SPANS_TYPE)
    )
    return F.array_sort(F.transform(spans, with_sort_key)).getField("span")


def _find_disclosing_pairs(
    docs: DataFrame, entities: DataFrame, pairs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs whose PMI exceeds the disclosure threshold."""
    candidates = materialize(
        pairs.groupBy("entity", "term")
        .agg(
            F.count("*").alias("with_both"),
            F.count_distinct("text_hash").alias("texts"),
        )
        .where(F.col("texts") >= policy.min_texts)
    )
    entity_counts = entities.groupBy("entity").agg(F.count("*").alias("with_entity"))
    pair_counts = materialize(
        lookup_join(candidates, _count_document_frequencies(docs, candidates), ["term"])
    )
    information_content = F.log(docs.count() / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    return materialize(
        lookup_join(pair_counts, entity_counts, ["entity"])
        .where(pmi > policy.max_disclosure * information_content)
        .select("entity", "term")
    )


def _count_document_frequencies(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return exact document frequencies for candidate terms and any hash filter false positives."""
    slots = (
        candidates.select(F.pmod("term", F.lit(FILTER_SLOTS)).cast("int"))
        .distinct()
        .toArrow()
    )
    is_candidate = np.zeros(FILTER_SLOTS, bool)
    is_candidate[slots[0].to_numpy()] = True
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(is_candidate)

    def extract_candidate_terms(texts: pa.Array) -> np.ndarray:
        words = Spans.of(pc.ascii_lower(texts)).terms()
        terms = _hash_terms_and_stems(words).ravel()
        mask = broadcast_filter.value[terms & (FILTER_SLOTS - 1)]
        bounds = counts_to_bounds(group_sums(mask, 2 * words.bounds))
        return distinct_per_group(terms[mask].view(np.uint64), bounds)[0].view(np.int64)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.concatenate(
                [extract_candidate_terms(texts) for texts in iter_chunks(batch["text"])]
            )
            yield pa.record_batch(
                list(np.unique(terms, return_counts=True)), ["term", "count"]
            )

    partial_counts = docs.select(document_text().alias("text")).mapInArrow(
        count_terms, "term bigint, count bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))


def _hash_terms_and_stems(words: Spans) -> np.ndarray:
    """Return each word's term and stem hashes. A word that is its own stem reuses the term hash."""
    term_hashes = words.hashes()
    stems = words.stems(STEM_BYTES)
    stem_hashes = np.where(stems.ends < words.ends, mix64(stems.hashes()), term_hashes)
    return np.column_stack([term_hashes, stem_hashes]).view(np.int64)


def _extract_mentions(text_array: pa.Array, window: int) -> list[tuple]:
    """Return one text's identifiers, each entity's context terms and their offsets, if it has PII."""
    text = text_array[0].as_py()
    identifiers = find_identifiers(text)
    if not identifiers:
        return []

    words = Spans.of(pc.ascii_lower(text_array)).terms()
    byte_to_char = counts_to_bounds(is_code_point_start(words.data))
    pii_mask = np.zeros(len(text), bool)
    for span in identifiers:
        pii_mask[span.start : span.end] = True
    pii_cumsum = counts_to_bounds(pii_mask)[byte_to_char]
    words = words.take(
        np.flatnonzero(pii_cumsum[words.starts] == pii_cumsum[words.ends])
    )
    hashes = _hash_terms_and_stems(words)
    offsets = byte_to_char[
        np.column_stack([words.starts, words.ends, words.stems(STEM_BYTES).ends])
    ]

    context_terms: dict[int, set[int]] = {}
    next_word_indices = np.searchsorted(
        offsets[:, 0], [span.start for span in identifiers]
    )
    for span, word_idx in zip(identifiers, next_word_indices):
        terms = hashes[max(word_idx - window, 0) : word_idx + window].ravel().tolist()
        context_terms.setdefault(
            _hash_entity(span.kind, text[span.start : span.end]), set()
        ).update(terms)
    is_context_term = np.isin(hashes[:, 0], list(set().union(*context_terms.values())))
    occurrences = [
        (term, stem, start, end, f"{text[start:stem_end]}*")
        for term, stem, start, end, stem_end in np.hstack([hashes, offsets])[
            is_context_term
        ].tolist()
    ]
    return [
        (
            identifiers,
            [(entity, list(terms)) for entity, terms in context_terms.items()],
            occurrences,
        )
    ]


def _hash_entity(kind: str, raw_value: str) -> int:
    """Hash an identifier after normalizing its case or stripping its digit separators."""
    normalized = (
        "".join(filter(str.isdigit, raw_value))
        if kind in ("card", "phone")
        else raw_value.lower()
    )
    return xxhash.xxh3_64_intdigest(f"{kind}:{normalized}".encode()) - 2**63
