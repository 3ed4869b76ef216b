"""Text normalisation and row hashing."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_ascii(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase A-Z. Other letters and whitespace are unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def row_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the non-null values joined by ``||``.

    Suitable as a fingerprint but not for change detection: the hash stays the same if a value moves
    into an adjacent null column, or if a column boundary shifts across a ``||`` in the data.
    """
    return F.sha2(
        F.array_join(F.array(*(F.col(name).cast("string") for name in columns)), "||"),
        256,
    )
