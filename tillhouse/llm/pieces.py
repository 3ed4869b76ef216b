"""N-best SentencePiece encoding of whole texts, and decoding.

A text's lattice splits wherever no piece can span two adjacent bytes, which is about once per word. Each
distinct *unit* between these boundaries is scored once per batch. The N best paths of the whole text differ
from the best path only in the N - 1 units with the smallest margin over their second-best segmentation,
so the A* search runs over just those units and is still exact.

Texts are not normalised. Encoding prepends a space and decoding strips it, so every text round-trips
exactly.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from tillhouse.llm.lattice import SCORE_UNIT, Lattice, Vocabulary
from tillhouse.llm.workers import prepare_workers

_BATCH_TEXT_BYTES = 5 * 2**20
_LATTICE_BYTES = 2**17
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "length": pa.int32(), "token_ids": _TOKEN_IDS_TYPE})
)
_ALTERNATIVES_TYPE = pa.list_(pa.struct({"score": pa.float64(), "edits": _EDITS_TYPE}))
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "token_ids": _TOKEN_IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "lossless": pa.bool_(),
    }
)


def default_model_file() -> str:
    """Return the path of the 32,000-piece model in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str, n_best: int = 4) -> DataFrame:
    """Encode each row, returning ``doc_id``, the best ``token_ids``, their ``score`` and next-best ``alternatives``.

    Each alternative has a ``score`` and a list of ``edits`` to the best ids; use ``segmentation`` to apply
    them. If a text has fewer than ``n_best`` segmentations, all are returned. ``lossless`` confirms that
    the ids decode to the text. A null or empty text has no ids, score 0 and no alternatives. Tie-breaking
    depends only on the text, so identical texts get identical results.

    Args:
        model_file: Path to a unigram or BPE model with byte fallback. It is loaded on the driver and broadcast.
    """
    if n_best < 1:
        raise ValueError("n_best is at least 1")
    prepare_workers(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                pc.binary_length(batch["text"]).to_numpy(), _BATCH_TEXT_BYTES
            ):
                columns = _encode(vocabulary.value, batch["text"][chunk], n_best)
                yield pa.record_batch(
                    [batch["doc_id"][chunk], *columns], schema=_ENCODED_SCHEMA
                )
        # The Python worker is reused across tasks and would otherwise hold this memory while idle.
        pa.default_memory_pool().release_unused()

    prefixed = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")
    texts = docs.select(
        F.col("doc_id").cast("long"), prefixed.cast("binary").alias("text")
    )
    return texts.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_SCHEMA))


def segmentation(rank: int) -> Column:
    """Return the token ids at zero-based ``rank`` in ``encode`` output, or null if there is no such segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.start + edit.length + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit.start), edit.token_ids, suffix)

    best_ids = F.col("token_ids")
    return (
        F.aggregate(
            F.reverse(F.get("alternatives", rank - 1).edits), best_ids, apply_edit
        )
        if rank
        else best_ids
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``.

    Null lists are treated as empty, and null and control ids are skipped. Invalid UTF-8 bytes become
    replacement characters. An out-of-vocabulary id fails the job.
    """
    prepare_workers(encoded.sparkSession)
    piece_bytes = encoded.sparkSession.sparkContext.broadcast(
        Vocabulary(model_file).spellings
    )

    @F.arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode_tokens(piece_bytes.value, token_ids).cast(pa.binary())

    prefixed = decode_batch(
        F.array_compact(F.coalesce("token_ids", F.array())).cast("array<int>")
    ).cast("string")
    return encoded.select(
        "doc_id",
        F.regexp_replace(F.make_valid_utf8(prefixed), r"\A ", "").alias("text"),
    )


def _decode_tokens(piece_bytes: pa.Array, token_ids: pa.ListArray) -> pa.Array:
    data, offsets = unpack_binary(piece_bytes.take(token_ids.flatten()))
    return pack_binary(
        data, offsets[sizes_to_offsets(token_ids.value_lengths().to_numpy())]
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array, n_best: int) -> list[pa.Array]:
    data, offsets = unpack_binary(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.can_join.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    encoded = pack_binary(data, unit_offsets).dictionary_encode()
    units = encoded.dictionary
    codes = encoded.indices.to_numpy()
    text_offsets = np.searchsorted(unit_offsets, offsets)

    paths, scores, margins = _find_best_segmentations(vocabulary, units)
    ordered_paths = paths.take(codes)
    token_ids = pa.ListArray.from_arrays(
        ordered_paths.offsets.take(text_offsets), ordered_paths.values
    )
    text_scores = np.diff(sizes_to_offsets(scores[codes])[text_offsets])

    selected = _select_lowest_margins(margins[codes], text_offsets, n_best - 1)
    lattice = Lattice(vocabulary, *unpack_binary(units.take(codes[selected])))
    selected_offsets = np.searchsorted(selected, text_offsets)
    text_starts = np.repeat(
        token_ids.offsets.to_numpy()[:-1], np.diff(selected_offsets)
    )
    token_starts = ordered_paths.offsets.to_numpy()[selected] - text_starts
    baseline = list(zip(token_starts.tolist(), paths.take(codes[selected]).to_pylist()))

    def find_alternatives(best_score: int, first: int, stop: int) -> list[tuple]:
        results = []
        for cost, unit_paths in (
            lattice.n_best(first, stop, n_best) if stop > first else ()
        ):
            edits = [
                (start, len(old), new)
                for (start, old), new in zip(baseline[first:stop], unit_paths)
                if new != old
            ]
            if edits:
                results.append(((best_score - cost) * SCORE_UNIT, edits))
        return results[: n_best - 1]

    alternatives = map(
        find_alternatives,
        text_scores.tolist(),
        selected_offsets[:-1].tolist(),
        selected_offsets[1:].tolist(),
    )
    lossless = pc.equal(
        _decode_tokens(vocabulary.spellings, token_ids), pack_binary(data, offsets)
    )
    return [
        token_ids,
        pa.array(text_scores * SCORE_UNIT),
        pa.array(alternatives, _ALTERNATIVES_TYPE),
        lossless,
    ]


def _find_best_segmentations(
    vocabulary: Vocabulary, units: pa.Array
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each unit's best token ids, their score, and their margin over the second-best segmentation."""
    paths, (scores, margins) = [], np.empty((2, len(units)), np.int64)
    for chunk in bounded_slices(pc.binary_length(units).to_numpy(), _LATTICE_BYTES):
        lattice = Lattice(vocabulary, *unpack_binary(units[chunk]))
        paths.append(lattice.best_paths())
        scores[chunk], margins[chunk] = lattice.best_scores(), lattice.margins()
    return pa.chunked_array(paths, _TOKEN_IDS_TYPE).combine_chunks(), scores, margins


def _select_lowest_margins(
    margins: np.ndarray, text_offsets: np.ndarray, units_per_text: int
) -> np.ndarray:
    """Return the sorted indices of each text's lowest-margin units, breaking ties by earliest position."""
    starts = np.unique(text_offsets)
    is_selected = np.zeros(len(margins), bool)
    for _ in range(units_per_text if len(margins) else 0):
        min_margins = np.repeat(
            np.minimum.reduceat(margins, starts[:-1]), np.diff(starts)
        )
        ties = np.flatnonzero(margins == min_margins)
        earliest = ties[np.searchsorted(ties, starts[:-1])]
        is_selected[earliest], margins[earliest] = True, np.iinfo(np.int64).max
    return np.flatnonzero(is_selected)
