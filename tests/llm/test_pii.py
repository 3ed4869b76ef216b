"""All addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    create_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tillhouse.llm.jobs import personal_data
from tillhouse.llm.pii import DisclosurePolicy, personal_spans, sanitise


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_regexes_on_random_text():
    fragments = [
        "a",
        "b.c",
        "@",
        "@d.e",
        ".",
        "_",
        "+",
        "+1",
        "-",
        " ",
        "(",
        "é",
        "12.",
        "007.",
        "256",
        "4111",
        "1111",
        "0",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(5000)]
    assert list(map(personal_spans, texts)) == list(map(plain_spans, texts))
    assert {span[0] for text in texts for span in plain_spans(text)} == set(PATTERNS)


@pytest.mark.parametrize("run", ["a", "1", "1 ", "1.", "a.", "+1"])
def test_scans_long_repetitive_text_in_linear_time(run):
    assert personal_spans(run * 300_000 + "; x@y.example")[-1].kind == "email"


def test_audit_columns_match_reference_regexes(spark, corpus_dir):
    results = collect_by_doc_id(personal_data(spark, corpus_dir))
    for row in read_sample_rows(corpus_dir):
        spans, result = plain_spans(row["text"]), results[row["doc_id"]]
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        kinds = [span[0] for span in spans]
        assert result[1:6] == (
            *map(kinds.count, PATTERNS),
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert (
            set(formatted_spans) <= set(result.spans.split(","))
            if spans
            else result.spans == ""
        )


def test_quasi_identifiers_are_generalised_or_removed(spark):
    texts = [
        f"The Zyxwell heir {label} of Marlowe is at Ann@mail.example" for label in "abc"
    ]
    texts += ["The Quorn heir of the market is at bob@mail.example"] * 3
    texts += [
        f"The heir a b c of the market is at {generate_prose(seed, 10)}"
        for seed in range(40)
    ]
    results = collect_by_doc_id(sanitise(create_numbered_documents(spark, texts)))
    assert results[0].text == "The [removed] heir a of mar* is at [email]"
    assert results[0].spans == [
        ("removed", 4, 11),
        ("generalised", 22, 29),
        ("email", 36, 52),
    ]
    assert results[3].text == "The Quorn heir of the market is at [email]"
    assert all(
        (results[doc_id].text, results[doc_id].spans) == (texts[doc_id], [])
        for doc_id in range(6, 46)
    )


def test_quasi_identifier_is_redacted_in_documents_without_pii(spark, tmp_path):
    texts = [
        f"Zyxwell {generate_prose(seed, 10)} ann@mail.example" for seed in range(20)
    ]
    texts += ["Ask Zyxwell", *(generate_prose(seed, 10) for seed in range(200))]
    create_numbered_documents(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_by_doc_id(personal_data(spark, str(tmp_path)))
    assert (results[20].n_email, results[20].spans) == (0, "removed:4:11")
    assert all(results[doc_id].spans == "" for doc_id in range(21, 221))


@pytest.mark.parametrize("joined", [False, True])
@pytest.mark.parametrize(
    "policy",
    [
        DisclosurePolicy(0.8, 2),
        DisclosurePolicy(0.8, 2, everywhere=False),
        DisclosurePolicy(0.55, 3, everywhere=True),
    ],
)
def test_redacted_terms_match_mutual_information_reference(
    shuffling_spark, monkeypatch, policy, joined
):
    if joined:
        monkeypatch.setattr("tillhouse.llm.pii._BROADCAST_TERM_BYTES", 0)
    rng, docs = random.Random(2), []
    for _ in range(300):
        person_ids = rng.sample(range(25), rng.choice([0, 0, 1, 2]))
        terms = {f"w{rng.randrange(150)}" for _ in range(3)} | {
            f"w{3 * person_id + rng.randrange(3)}" for person_id in person_ids
        }
        docs.append((terms, {f"p{person_id}@mail.example" for person_id in person_ids}))
    doc_freq = Counter(item for terms, entities in docs for item in terms | entities)
    cooccurrences = Counter(
        (term, entity)
        for terms, entities in docs
        for term in terms
        for entity in entities
    )
    quasi_identifiers = {
        term
        for (term, entity), support in cooccurrences.items()
        if support >= policy.min_support
        and math.log(support * 300 / doc_freq[term] / doc_freq[entity])
        >= policy.max_disclosure * math.log(300 / doc_freq[entity])
    }
    texts = [" ".join([*terms, *entities]) for terms, entities in docs]
    results = collect_by_doc_id(
        sanitise(create_numbered_documents(shuffling_spark, texts), policy)
    )
    assert quasi_identifiers
    for doc_id, (terms, entities) in enumerate(docs):
        redacted = {
            texts[doc_id][span.start : span.end] for span in results[doc_id].spans
        }
        assert redacted == entities | (
            terms & quasi_identifiers if entities or policy.everywhere else set()
        )


def test_overlapping_pii_spans_are_both_masked(spark):
    assert (
        sanitise(create_numbered_documents(spark, ["😀 x@10.0.0.1 end"])).first().text
        == "😀 [email][ip] end"
    )


def test_edge_case_rows_pass_through_unredacted(odd_docs, no_docs):
    actual = Counter(
        (row.doc_id, row.text, len(row.spans)) for row in sanitise(odd_docs).collect()
    )
    assert actual == Counter(
        (doc_id, text or "", 0) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert sanitise(no_docs).isEmpty()
