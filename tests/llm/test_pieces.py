import math
import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    collect_by_doc_id,
    create_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import collect_row_counts
from tillhouse.llm.jobs import piece_segmentations
from tillhouse.llm.lattice import SCORE_UNIT, Vocabulary
from tillhouse.llm.pieces import decode, default_model_file, encode, segmentation


@pytest.fixture(scope="module")
def model_file() -> str:
    return default_model_file()


def collect_segmentations(encoded_df, n_best: int) -> dict[int, list[tuple]]:
    """Return the score and token ids of each segmentation, keyed by document id."""
    rows = encoded_df.select(
        "doc_id", "score", "alternatives.score", *map(segmentation, range(n_best))
    ).collect()
    return {
        doc_id: list(zip([best_score, *alternative_scores], paths))
        for doc_id, best_score, alternative_scores, *paths in rows
    }


def reference_best_scores(
    text: str, scores: dict[str, float], byte_score: float, n_best: int
) -> list[float]:
    best_scores = [[0.0]]
    for end in range(1, len(text) + 1):
        edges = [
            (start, scores[text[start:end]])
            for start in range(max(0, end - 16), end)
            if text[start:end] in scores
        ]
        if text[end - 1] not in scores:
            edges.append((end - 1, byte_score * len(text[end - 1].encode())))
        best_scores.append(
            sorted(
                (
                    prefix_score + score
                    for start, score in edges
                    for prefix_score in best_scores[start]
                ),
                reverse=True,
            )[:n_best]
        )
    return best_scores[-1]


def write_unigram_model(path, scores: dict[str, float]) -> str:
    """Write a SentencePiece unigram model directly in the protobuf wire format and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score, 1) for text, score in scores.items()]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    whitespace_preserving_normalizer = encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    path.write_bytes(
        b"".join(
            [*pieces, unigram_with_byte_fallback, whitespace_preserving_normalizer]
        )
    )
    return str(path)


def test_unigram_n_best_scores_match_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    pieces = sorted(
        {"".join(rng.choices("abcé▁", k=rng.randint(1, 4))) for _ in range(120)}
        | set("abcé▁")
    )
    model_file = write_unigram_model(
        tmp_path / "unigram.model", {piece: -rng.uniform(1, 9) for piece in pieces}
    )
    texts = ["".join(rng.choices("abcé ", k=rng.randint(1, 25))) for _ in range(150)]
    actual = collect_segmentations(
        encode(create_numbered_documents(spark, texts), model_file, n_best=5), 5
    )
    processor = SentencePieceProcessor(model_file)
    for doc_id, text in enumerate(texts):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode_as_ids(text, 5)
        ]
        assert [score for score, _ in actual[doc_id]] == pytest.approx(
            expected, abs=1e-3
        )


def test_full_text_n_best_scores_match_reference_viterbi(spark, model_file):
    vocabulary = Vocabulary(model_file)
    processor = SentencePieceProcessor(model_file)
    scores_by_id = vocabulary.scores * SCORE_UNIT
    scores = {
        processor.id_to_piece(i).replace("▁", " "): scores_by_id[i]
        for i in range(259, 32000)
    }
    texts = [generate_prose(seed, 60) for seed in range(20)] + [
        "a",
        "7",
        "  two   spaces ",
        "the the the the",
        "𝔘 naïve 漢字\t😀",
    ]
    for doc_id, paths in collect_segmentations(
        encode(create_numbered_documents(spark, texts), model_file, n_best=6), 6
    ).items():
        assert [score for score, _ in paths] == reference_best_scores(
            " " + texts[doc_id], scores, scores_by_id[3], 6
        )
        assert len({tuple(ids) for _, ids in paths}) == len(paths)
        assert all(
            math.fsum(scores_by_id[ids]) == score
            and processor.decode(ids) == texts[doc_id]
            for score, ids in paths
        )


def test_corpus_round_trips_with_token_count_comparable_to_bpe(
    spark, corpus_dir, model_file
):
    encoded_df = piece_segmentations(spark, corpus_dir)
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(corpus_dir)}
    assert collect_row_counts(decode(encoded_df, model_file)) == Counter(texts.items())
    encoded_rows = collect_by_doc_id(encoded_df).values()
    bpe_token_ids = SentencePieceProcessor(model_file).encode(list(texts.values()))
    assert all(row.lossless for row in encoded_rows)
    assert sum(len(row.token_ids) for row in encoded_rows) <= 1.02 * sum(
        map(len, bpe_token_ids)
    )


@pytest.mark.parametrize("n_best", [1, 3])
def test_edge_case_rows_round_trip(odd_docs, no_docs, model_file, n_best):
    decoded_df = decode(encode(odd_docs, model_file, n_best), model_file)
    assert collect_row_counts(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()
    )
    assert tuple(encode(odd_docs.filter("doc_id = 1"), model_file, n_best).first()) == (
        1,
        [],
        0,
        [],
        True,
    )
    assert encode(no_docs, model_file, n_best).isEmpty()


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, model_file):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [1, None, 2]), (3, [3 + 0xFF])],
        "doc_id long, token_ids array<long>",
    )
    assert collect_row_counts(decode(encoded_df, model_file)) == {
        (1, ""): 1,
        (2, ""): 1,
        (3, "�"): 1,
    }
