"""Exact deduplication with content-defined chunking, using only DataFrame expressions.

Each text is split at content-defined boundaries, and each distinct chunk gets an ID that is verified
to be collision-free. A text's recipe is its ordered list of chunk IDs, so two texts are equal if and
only if their recipes are. Chunks are shuffled once, for the collision check; later stages shuffle
only recipes, which are about 1/40 the size of the text.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import bind_once, sequence_from_one, text_or_empty
from tillhouse.llm.rows import select_deduplicated_rows, text_sha256
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# A segment runs to the end of a sentence or line, or for 256 characters if there is no delimiter.
_SEGMENT_PATTERN = r"[^.\n]{1,256}[.\n]?|[.\n]{1,256}"
_SHA256_BYTES = 32


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting text into chunks and computing chunk IDs.

    Attributes:
        mean_segments: Average number of segments per chunk. A chunk ends after a sentence or line whose hash
            is divisible by this value, so an edit changes its own chunk without shifting other boundaries.
        id_bytes: Number of leading bytes of a chunk's SHA-256 used as its ID.
    """

    mean_segments: int = 16
    id_bytes: int = 12

    def chunks(self, text: Column) -> Column:
        """Split text into chunks that concatenate back to the original. Empty text has no chunks."""

        def group_segments(segments: Column) -> Column:
            def is_chunk_end(position: Column) -> Column:
                is_boundary = (
                    F.xxhash64(F.element_at(segments, position)) % self.mean_segments
                    == 0
                )
                return is_boundary | (position == F.size(segments))

            def split_at_boundaries(boundaries: Column) -> Column:
                def build_chunk(end: Column, index: Column) -> Column:
                    prev_end = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
                    return F.concat_ws(
                        "", F.slice(segments, prev_end + 1, end - prev_end)
                    )

                return F.transform(boundaries, build_chunk)

            return bind_once(
                F.filter(sequence_from_one(F.size(segments)), is_chunk_end),
                split_at_boundaries,
            )

        return bind_once(
            F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), group_segments
        )

    def identifier(self, chunk: Column) -> Column:
        return F.unhex(F.substring(F.sha2(chunk, 256), 1, 2 * self.id_bytes))

    def recipe(self, text: Column) -> Column:
        """Return the text's chunk IDs in order."""
        return F.transform(self.chunks(text), self.identifier)


def build_chunk_store(docs_df: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return ``chunk_id`` and ``chunk`` for every distinct chunk, deduplicating map-side before the shuffle."""
    chunks_df = docs_df.select(
        F.explode(config.chunks(text_or_empty())).alias("chunk")
    ).distinct()
    return chunks_df.select(
        config.identifier(F.col("chunk")).alias("chunk_id"), "chunk"
    )


def resolve_chunk_id_collisions(
    docs_df: DataFrame, config: ChunkingConfig
) -> ChunkingConfig:
    """Return ``config`` with chunk IDs long enough to have no collisions in ``docs_df``.

    Chunk contents are compared directly, so recipe equality does not assume the hash is collision-free.
    """
    while (
        not build_chunk_store(docs_df, config)
        .groupBy("chunk_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        if config.id_bytes == _SHA256_BYTES:
            raise ValueError("two different chunks have the same SHA-256")
        config = replace(config, id_bytes=min(2 * config.id_bytes, _SHA256_BYTES))
    return config


def find_exact_duplicates(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Assign every row to a group with identical text and flag the canonical row of each group.

    Returns ``doc_id``, ``keep_id`` (the group's largest ID), ``group_size``, ``kept``, ``text_sha256``
    and ``recipe``. Null and empty texts form one group. Exactly one row per group is kept, even
    when the largest ID is duplicated or all IDs are null.
    """
    recipe = resolve_chunk_id_collisions(docs_df, config).recipe(text_or_empty())
    # Materialize the row IDs with the recipes so that a later retry cannot change them.
    id_cols = (
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        text_sha256().alias("text_sha256"),
    )
    recipes_df = materialize(docs_df.select(*id_cols, recipe.alias("recipe")))
    canonical_row = F.max(F.struct("doc_id", "row"))
    groups_df = recipes_df.groupBy("recipe").agg(
        canonical_row.alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup(recipes_df, groups_df, "recipe", "inner").select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
        "recipe",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return select_deduplicated_rows(
        docs_df, find_exact_duplicates(docs_df, config).filter("kept")
    )
