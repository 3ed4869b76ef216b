"""Secret scanning based on corpus-wide ownership frequency, using only DataFrame expressions.

Regexes find candidates but cannot distinguish a leaked key from a documentation example. Frequency can:
examples are copied into many owners' repositories, while a real credential appears under a single owner.
Only hashes of the candidates are stored, shuffled or returned.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import bind_once, text_or_empty
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose match is a candidate if capture group ``value_group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    value_group: int = 0


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        value_group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
# Matches any long token. Produces too many false positives to report without corpus-wide ownership counts.
_OPAQUE_DETECTOR = Detector("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_DETECTORS = (*BASE_DETECTORS, _OPAQUE_DETECTOR)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs_df: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array for every row, with secrets sorted by start offset and then kind.

    Each secret has a ``kind``, ``start`` and ``end`` offsets in code points, ``value_sha256``, counts of the
    distinct ``owners`` and ``repositories`` containing the value, and the first ``verdict`` that applies:

    * ``example`` if it occurs under at least ``example_owners`` owners and ``example_repositories`` repositories;
    * ``placeholder`` if it matches a placeholder pattern or has too few distinct characters;
    * ``live`` if it has a single owner, or ``shared`` if it has several.

    All base detector matches are reported regardless of verdict. Other long tokens that mix digits, uppercase
    and lowercase are reported as kind ``opaque``, and only if they are live. A null owner or repository
    counts as a distinct value, duplicate rows count once, and null text has no secrets.

    Args:
        owner: Name of the column identifying the document's owner.
        repository: Name of the column identifying the document's repository within that owner.
    """
    matches = F.concat(
        *(
            _matches(text_or_empty(), index, detector)
            for index, detector in enumerate(_DETECTORS)
        )
    )
    # Materialize the row IDs with the matches so that a later retry cannot change them.
    row_id = F.monotonically_increasing_id().alias("row")
    ownership_cols = F.col(owner).alias("owner"), F.col(repository).alias("repository")
    scanned_df = materialize(
        docs_df.select(row_id, "doc_id", *ownership_cols, matches.alias("matches"))
    )
    candidates_df = materialize(_locate_matches(scanned_df))

    verdict = (
        F.when(
            (F.col("owners") >= example_owners)
            & (F.col("repositories") >= example_repositories),
            "example",
        )
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    classified_df = lookup(
        candidates_df, aggregate_ownership(candidates_df), "value_sha256", "inner"
    ).withColumn("verdict", verdict)
    reported_df = classified_df.filter(
        (F.col("kind") != _OPAQUE_DETECTOR.kind) | (F.col("verdict") == "live")
    )
    secret = F.struct(
        "kind", "start", "end", "value_sha256", "owners", "repositories", "verdict"
    ).alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", "order", secret)))
    secrets_by_row_df = reported_df.groupBy("row").agg(sorted_secrets.alias("found"))
    secrets = F.coalesce(F.col("found.secret"), F.array())
    return scanned_df.join(secrets_by_row_df, "row", "left").select(
        "doc_id", secrets.alias("secrets")
    )


def aggregate_ownership(candidates_df: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per ``value_sha256``. Every step uses partial aggregation."""
    distinct_df = candidates_df.select("value_sha256", "owner", "repository").distinct()
    per_owner_df = distinct_df.groupBy("value_sha256", "owner").agg(
        F.count("*").alias("repositories")
    )
    return per_owner_df.groupBy("value_sha256").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )


def _matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return all detector matches, candidate or not, with their ``length`` and ``gap`` from the previous match."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            F.regexp_extract(match, detector.pattern, detector.value_group)
            if detector.value_group
            else match
        )
        is_candidate = F.length(value) >= detector.min_length
        if detector is _OPAQUE_DETECTOR:
            is_candidate = (
                value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
            )
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(detector_index).alias("order"),
            F.lit(detector.kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(is_candidate, F.sha2(value, 256)).alias("value_sha256"),
            (
                is_candidate
                & has_enough_distinct_chars
                & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split(text, detector.pattern), 1, F.size(matches)),
        ).otherwise(matches)
        return F.zip_with(matches, gaps, build_match_struct)

    return bind_once(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0), zip_with_gaps
    )


def _locate_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate with its offsets, dropping opaque tokens that overlap a base match."""
    matches_df = scanned_df.select(
        "row", "owner", "repository", F.posexplode("matches").alias("place", "match")
    )
    matches_df = matches_df.select(
        "row", "owner", "repository", "place", "match.*"
    ).repartition("row")
    cumulative_window = Window.partitionBy("row", "order").orderBy("place")
    matches_df = matches_df.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    matches_df = matches_df.withColumn("start", F.col("end") - F.col("length")).filter(
        F.isnotnull("value_sha256")
    )

    is_base = F.col("kind") != _OPAQUE_DETECTOR.kind
    row_window = Window.partitionBy("row")
    prev_base_end = F.max(F.when(is_base, F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps_base = F.coalesce(
        (prev_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    return (
        matches_df.withColumn("stays", is_base | ~overlaps_base)
        .filter("stays")
        .drop("place", "gap", "length", "stays")
    )
