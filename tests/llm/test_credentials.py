"""Tests for secret detection. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    create_numbered_documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import collect_row_counts
from tillhouse.llm.credentials import find_secrets
from tillhouse.llm.jobs import leaked_secrets

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_base_spans(row) -> list[tuple]:
    return [secret[:3] for secret in row.secrets if secret.kind != "opaque"]


def test_audit_columns_match_reference_regexes(spark, corpus_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = plain_spans(row["text"])
        spans_text = ",".join("{}:{}:{}".format(*span) for span in spans)
        kinds = [span[0] for span in spans]
        return (
            row["doc_id"],
            *map(kinds.count, PATTERNS),
            hashlib.sha256(spans_text.encode()).hexdigest(),
            spans_text,
        )

    actual_df = leaked_secrets(spark, corpus_dir).drop("n_live", "n_example")
    assert collect_row_counts(actual_df) == Counter(
        map(build_expected_row, read_sample_rows(corpus_dir))
    )


def test_offsets_match_reference_regexes_on_random_fragments(shuffling_spark):
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "Q7Z9W2",
        "0a1b2c3d4e5f6a7b",
        "abc",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    rows_by_id = collect_by_doc_id(
        find_secrets(create_numbered_documents(shuffling_spark, texts))
    )
    assert [get_base_spans(rows_by_id[doc_id]) for doc_id in range(400)] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for text in texts for span in plain_spans(text)} == set(PATTERNS)


def test_owner_count_distinguishes_example_from_live_credentials(spark):
    example_secret = "Zq8Lm3Rt7Vx1Kp5Nw9Bc2Hd"
    live_secret = "Jf4Gs6Yu0Ea8Tn2Mo7Ci3Xb"
    rows = [
        (
            doc_id,
            f"token={example_secret} and {example_secret[::-1]}",
            "en",
            f"owner {doc_id % 3}",
        )
        for doc_id in range(6)
    ]
    rows += [(doc_id, f"use {live_secret}", "en", "owner 0") for doc_id in (6, 7, 7)]
    rows += [
        (8, "password: changeme1", "en", None),
        (9, "secret=k3v9q1zt", "en", "a"),
        (10, "secret=k3v9q1zt", "en", None),
    ]
    rows_by_id = collect_by_doc_id(find_secrets(create_documents_df(spark, rows)))
    actual = {
        doc_id: [(secret.kind, *secret[-3:]) for secret in row.secrets]
        for doc_id, row in rows_by_id.items()
    }
    assert actual[0] == [("assign", 3, 6, "example")]
    assert actual[7] == [("opaque", 1, 2, "live")]
    assert actual[8] == [("assign", 1, 1, "placeholder")]
    assert actual[9] == [("assign", 2, 2, "shared")]


def test_returns_one_result_per_edge_case_row(odd_docs, no_docs):
    actual = Counter(
        (row.doc_id, *get_base_spans(row)) for row in find_secrets(odd_docs).collect()
    )
    assert actual == Counter(
        (doc_id, *plain_spans(text)) for doc_id, text, *_ in make_edge_case_rows()
    )
    assert find_secrets(no_docs).isEmpty()


def test_handles_many_secrets_in_one_document(spark):
    text = " ".join(f"{i:032x}" for i in range(20_000))
    assert get_base_spans(
        find_secrets(create_numbered_documents(spark, [text])).first()
    ) == plain_spans(text)
