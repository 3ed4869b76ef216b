"""Information-theoretic sanitisation of personally identifiable information (PII).

Masking an address or a card number is not enough if the surrounding words can re-identify its owner.
Values matched by the PII patterns are the protected entities. An entity's information content is
``-log p(entity)``, and a term's disclosure is its pointwise mutual information (PMI) with that entity.
All probabilities come from document frequencies over the whole corpus. A term that discloses nearly all
of an entity's information is generalised to a safe stem where possible, and removed otherwise.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.frames import add_pushdown_barrier
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

_TERM_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 3
_MAX_TERMS_PER_TASK = 500_000
# Broadcast the revealing terms if their total size is within this limit. Otherwise, join them to the texts.
_BROADCAST_TERM_BYTES = 4 * 2**20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_STRING_LIST_TYPE = pa.list_(pa.string())
_REDACTED_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})


class Span(NamedTuple):
    """A text range in code points, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds and scope for sanitising revealing terms.

    Attributes:
        max_disclosure: Sanitise terms that disclose at least this fraction of an entity's information
            content. At 1, only terms that never occur without the entity are sanitised.
        min_support: Minimum number of distinct texts in which a term and an entity must co-occur.
            Guards against false positives from rare words seen once with an entity.
        everywhere: Whether to also sanitise revealing terms in documents that contain no PII.
    """

    max_disclosure: float = 0.95
    min_support: int = 2
    everywhere: bool = True


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn = (sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(digits))
    return 12 <= len(digits) <= 19 and sum(luhn) % 10 == 0


# Maps each PII kind to a (pattern, validator) pair. The look-behinds and possessive quantifiers keep the
# search linear on long runs of letters or digits without affecting the matches.
_DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)
_PREFILTER_CHARS = "@0123456789"


def personal_spans(text: str) -> list[Span]:
    """Find email, IP, card and phone spans, sorted by start and then kind. Spans of different kinds may overlap."""
    if not any(character in text for character in _PREFILTER_CHARS):
        return []
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact each row, returning ``doc_id``, the sanitised ``text`` and the replaced ``spans`` of the original.

    PII is replaced with a tag such as ``[email]``. A revealing term is truncated to its first three letters
    plus an asterisk (kind ``generalised``) if that stem is not revealing; otherwise it is ``removed``. Spans
    are ordered by start. Null text becomes an empty string. Duplicate rows count towards the probabilities,
    but only once towards ``min_support``.
    """
    prepare_workers(docs.sparkSession)
    text = F.col("text")
    prefiltered = F.when(text.rlike(f"[{_PREFILTER_CHARS}]"), text).otherwise("")
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    scanned = add_pushdown_barrier(
        texts.withColumn(
            "spans", _apply_row_udf(personal_spans, _SPANS_TYPE, prefiltered)
        ),
        "spans",
    )
    has_pii = F.size("spans") > 0
    pii_docs = _with_row_ids(scanned.where(has_pii))
    revealing = materialize(_find_revealing_terms(docs, pii_docs, policy))
    if policy.everywhere:
        return _redact_documents(texts, revealing)
    return _redact_documents(pii_docs, revealing).unionByName(scanned.where(~has_pii))


def _with_row_ids(texts: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialize the result so that a retry cannot change the ids."""
    return materialize(
        texts.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    )


def _explode_terms(texts: DataFrame) -> DataFrame:
    """Return a (``row``, ``term``) pair for each distinct term and stem in each text."""
    return texts.select(
        "row",
        F.explode(
            _apply_row_udf(_extract_terms, _STRING_LIST_TYPE, F.col("text"))
        ).alias("term"),
    )


def _redact_documents(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """Redact PII and ``revealing`` terms. The terms are broadcast or joined based on size, with identical results."""
    text = F.col("text")
    if (
        revealing.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    ) <= _BROADCAST_TERM_BYTES:
        terms = texts.sparkSession.sparkContext.broadcast(
            frozenset(term for (term,) in revealing.collect())
        )
        result = _apply_row_udf(
            lambda original: _redact_text(original, terms.value), _REDACTED_TYPE, text
        )
    else:
        with_ids = _with_row_ids(texts)
        matched_terms = lookup(
            materialize(_explode_terms(with_ids)), revealing, "term", "left_semi"
        )
        texts = with_ids.join(
            matched_terms.groupBy("row").agg(F.collect_list("term").alias("terms")),
            "row",
            "left",
        )
        result = _apply_row_udf(
            _redact_text, _REDACTED_TYPE, text, F.coalesce("terms", F.array())
        )
    return texts.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def _document_frequencies(docs: DataFrame) -> DataFrame:
    """Compute the document frequency (``with_term``) of each ``term`` and stem in the corpus."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch[0])
        while True:
            counts = Counter()
            for text in texts:
                counts.update(_extract_terms(text))
                if len(counts) >= _MAX_TERMS_PER_TASK:
                    break
            if not counts:
                return
            yield pa.record_batch(
                {"term": list(counts), "documents": list(counts.values())}
            )

    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    partial_counts = texts.mapInArrow(count_terms, "term string, documents long")
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_revealing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``term`` that meets the policy's disclosure and support thresholds for an entity in ``pii_docs``."""
    num_docs = max(docs.count(), 1)
    doc_terms = materialize(_explode_terms(pii_docs))

    # A term's count across all PII documents is an upper bound on its co-occurrences with any one entity.
    # Use it to prune common words before joining terms to entities.
    pii_term_counts = (
        doc_terms.groupBy("term").count().where(F.col("count") >= policy.min_support)
    )
    min_ratio = (policy.min_support / num_docs) ** (1 - policy.max_disclosure)
    candidates = _document_frequencies(docs).join(pii_term_counts, "term")
    candidates = materialize(
        candidates.where(F.col("count") >= min_ratio * F.col("with_term")).drop("count")
    )
    candidate_occurrences = materialize(lookup(doc_terms, candidates, "term", "inner"))

    cooccurrences = (
        candidate_occurrences.join(_find_entity_mentions(pii_docs, policy), "row")
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(
            F.count("*").alias("with_both"),
            F.count_distinct("text_hash").alias("support"),
        )
    )
    information_content = F.log(num_docs / F.col("with_entity"))
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    is_revealing = (information_content > 0) & (
        pmi >= policy.max_disclosure * information_content
    )
    return (
        cooccurrences.where(is_revealing & (F.col("support") >= policy.min_support))
        .select("term")
        .distinct()
    )


def _find_entity_mentions(pii_docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return (row, entity) pairs for entities in at least ``min_support`` rows, with each entity's row count.

    Entities with identical row sets are deduplicated, so a copied address list is joined to its terms only once.
    """
    value = F.explode(
        _apply_row_udf(_extract_entities, _STRING_LIST_TYPE, F.col("text"))
    ).alias("value")
    mentions = pii_docs.select("row", F.xxhash64("text").alias("text_hash"), value)
    mentions = materialize(mentions.withColumn("value", F.sha2("value", 256)))
    row_set_hash = F.bit_xor(F.xxhash64("row"))
    entities = mentions.groupBy("value").agg(
        row_set_hash.alias("entity"), F.count("*").alias("with_entity")
    )
    frequent_entities = entities.where(F.col("with_entity") >= policy.min_support)
    return (
        lookup(mentions, frequent_entities, "value", "inner").drop("value").distinct()
    )


def _apply_row_udf(func, dtype: pa.DataType, *columns: Column) -> Column:
    """Apply a row-wise function as an Arrow UDF, in chunks to avoid converting a whole batch to Python objects."""

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = (
            [array.slice(start, 256).to_pylist() for array in arrays]
            for start in range(0, len(arrays[0]), 256)
        )
        return pa.chunked_array(
            [pa.array(map(func, *chunk), dtype) for chunk in chunks], dtype
        ).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(dtype))(*columns)


def _extract_entities(text: str) -> list[str]:
    """Return the distinct, normalised PII values in a text."""
    matches = (
        (span.kind, text[span.start : span.end]) for span in personal_spans(text)
    )
    return list(
        {
            _extract_digits(value) if kind in ("card", "phone") else value.lower()
            for kind, value in matches
        }
    )


def _iter_uncovered_ranges(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield the start and end of each range not covered by a span."""
    cursor = 0
    for span in spans:
        yield cursor, max(cursor, span.start)
        cursor = max(cursor, span.end)
    yield cursor, len(text)


def _stem(term: str) -> str | None:
    """Return the term's prefix followed by ``*``, or None if the term is too short to generalise."""
    return term[:_STEM_LENGTH] + "*" if len(term) > _STEM_LENGTH + 1 else None


def _extract_terms(text: str) -> list[str]:
    """Return the distinct lowercase words outside PII spans, and their stems."""
    return _extract_terms_outside_spans(text, personal_spans(text))


def _extract_terms_outside_spans(text: str, pii_spans: list[Span]) -> list[str]:
    terms = set()
    for start, end in _iter_uncovered_ranges(text, pii_spans):
        terms.update(map(str.lower, _TERM_PATTERN.findall(text, start, end)))
    return [*terms, *set(filter(None, map(_stem, terms)))]


def _redact_text(text: str, revealing: Collection[str]) -> tuple[str, list[Span]]:
    pii_spans = personal_spans(text)
    revealing = frozenset(revealing)
    has_revealing_terms = revealing and not revealing.isdisjoint(
        _extract_terms_outside_spans(text, pii_spans)
    )
    replacements = [(span, f"[{span.kind}]") for span in pii_spans]
    for start, end in (
        _iter_uncovered_ranges(text, pii_spans) if has_revealing_terms else ()
    ):
        for match in _TERM_PATTERN.finditer(text, start, end):
            term = match[0].lower()
            stem = _stem(term)
            if (stem or term) in revealing:
                replacements.append((Span("removed", *match.span()), "[removed]"))
            elif term in revealing:
                replacements.append((Span("generalised", *match.span()), stem))
    replacements.sort(key=lambda replacement: replacement[0].start)
    spans = [span for span, _ in replacements]
    tags = [tag for _, tag in replacements]
    return (
        "".join(
            text[start:end] + tag
            for (start, end), tag in zip(
                _iter_uncovered_ranges(text, spans), [*tags, ""]
            )
        ),
        spans,
    )
