"""Column expressions for parsing CSV content stored in a string column, one record per line.

Spark's CSV reader silently repairs malformed quoting and does not track line numbers. Uploads must
be validated line by line so that the sender can be told what to fix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

# Regex for the valid values of each declared numeric type.
NUMBER_PATTERNS = {
    "bigint": r"\A-?\d{1,18}\z",
    "int": r"\A-?\d{1,9}\z",
    "decimal(12,2)": r"\A-?\d{1,10}(?:\.\d\d?)?\z",
    "decimal(4,2)": r"\A-?\d{1,2}(?:\.\d\d?)?\z",
}


def lines_of(content: Column, limit: int = -1) -> Column:
    """Split file content into lines, removing line endings and any leading byte order mark."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.split(text, _LINE_END, limit)


def extract_header(content: Column) -> Column:
    """Return the first line of the file content."""
    return lines_of(content, limit=2)[0]


def fields_of(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if any field has malformed quoting."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        F.transform(quoted_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_bad_number(field: Column, declared_type: Column) -> Column:
    """Return whether a non-empty field is invalid for its type. Types not in ``NUMBER_PATTERNS`` always pass."""
    matches_pattern = F.coalesce(
        *(
            F.when(declared_type == name, field.rlike(pattern))
            for name, pattern in NUMBER_PATTERNS.items()
        ),
        F.lit(True),
    )
    return declared_type.isNotNull() & (field != "") & ~matches_pattern
