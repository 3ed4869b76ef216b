"""All CSV input in these tests is synthetic, and most of it is deliberately malformed."""

from itertools import product

from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions.csv_text import fields_of, lines_of


def reference_parse_csv_line(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == ",":
            state = "start"
            fields.append("")
        elif char == '"' and state != "bare":
            fields[-1] += char if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            state = "bare"
            fields[-1] += char
    return None if state == "quoted" else fields


def apply_to_texts(spark, column_fn, texts) -> dict:
    return dict(
        create_df(spark, "text string", zip(texts))
        .select("text", column_fn(F.col("text")))
        .collect()
    )


def test_all_short_lines_match_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('",😀', repeat=length)
    ]
    assert apply_to_texts(spark, fields_of, lines) == {
        line: reference_parse_csv_line(line) for line in lines
    }


def test_parses_very_long_lines_without_truncation(spark):
    lines = [
        '"' + 'a""' * 100_000 + '"',
        ",".join(['"b"'] * 50_000),
        '"' + "c" * 300_000,
    ]
    assert apply_to_texts(spark, fields_of, lines) == {
        line: reference_parse_csv_line(line) for line in lines
    }


def test_strips_line_endings_and_leading_bom(spark):
    expected = {
        "\ufeffa\r\nb\nc": ["a", "b", "c"],
        "a\rb\n\ufeffc\n": ["a\rb", "\ufeffc", ""],
        "": [""],
        None: None,
    }
    assert apply_to_texts(spark, lines_of, expected) == expected
