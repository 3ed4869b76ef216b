import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import INVALID_DATES
from tests.support import create_df, create_session
from tillhouse.functions.dates import ceil_to_day, detect_date_format, parse_datetime

FORMATS_BY_PATTERN = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d/\d\d/\d{4}": "%d/%m/%Y",
}


def reference_parse_datetime(text: str) -> datetime | None:
    for pattern, date_format in FORMATS_BY_PATTERN.items():
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, date_format)
            except ValueError:
                return None
    return None


def parse_with_spark(spark, texts) -> dict:
    return dict(
        create_df(spark, "text string", zip(texts))
        .select("text", parse_datetime("text"))
        .collect()
    )


def test_supported_formats_parse_to_same_timestamp(spark):
    assert set(
        parse_with_spark(
            spark, ["2026-09-01", "2026-09-01 00:00:00", "01/09/2026"]
        ).values()
    ) == {datetime(2026, 9, 1)}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_return_null_without_raising(spark, ansi):
    assert parse_with_spark(
        create_session(spark, {"spark.sql.ansi.enabled": ansi}), INVALID_DATES
    ) == dict.fromkeys(INVALID_DATES)


def test_single_character_mutations_match_strptime(spark):
    # Synthetic inputs: substitute, delete or insert one character at each position of a valid date string.
    texts = {
        text[:position] + replacement + text[position + width :]
        for text in ("2024-02-29", "1000-12-31 23:59:50", "30/01/2100")
        for position in range(len(text) + 1)
        for replacement in ("", *"0123456789-/:. TZ+\n٣")
        for width in (0, 1)
    }
    assert parse_with_spark(spark, texts) == {
        text: reference_parse_datetime(text) for text in texts
    }


def test_preserves_timestamp_in_session_time_zone_dst_gap(spark):
    session = create_session(spark, {"spark.sql.session.timeZone": "America/New_York"})
    assert parse_with_spark(session, ["2026-03-08 02:30:00"]) == {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)
    }


def test_detects_date_formats(spark):
    expected = {
        "2026-09-01": "iso_date",
        "2026-09-01 10:00:00": "iso_datetime",
        "01/09/2026": "day_first",
        "1/9/2026": "unparseable",
        None: "missing",
    }
    df = create_df(spark, "text string", zip(expected))
    assert (
        dict(
            df.select(
                "text", detect_date_format(F.col("text"), parse_datetime("text"))
            ).collect()
        )
        == expected
    )


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    expected = {
        datetime(2026, 1, 31): date(2026, 1, 31),
        datetime(2026, 1, 31, 0, 0, 1): date(2026, 2, 1),
        None: None,
    }
    df = create_df(spark, "time timestamp_ntz", zip(expected))
    assert dict(df.select("time", ceil_to_day("time")).collect()) == expected
