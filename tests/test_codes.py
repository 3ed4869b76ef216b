import pytest

from tests.support import collect_row_counts
from tillhouse.operators.codes import apply_with_dictionary_encoding


@pytest.mark.parametrize(("max_codes", "is_coded"), [(9, True), (8, False)])
def test_transform_returns_same_rows_with_or_without_dictionary_encoding(
    shuffling_spark, monkeypatch, max_codes, is_coded
):
    monkeypatch.setattr("tillhouse.operators.codes._MAX_CODES", max_codes)
    values_expr = "array(NULL, '', 'x')"
    captured_columns = []
    input_df = shuffling_spark.range(36).selectExpr(
        f"{values_expr}[id % 3] AS a",
        "id % 18 AS key",
        f"{values_expr}[id DIV 3 % 3] AS b",
    )

    def transform(df):
        captured_columns.append(df.columns)
        return df.repartition("key").selectExpr("*", "key * 2 AS doubled")

    result_df = apply_with_dictionary_encoding(input_df, ["a", "b"], transform)
    assert {"a", "b"}.isdisjoint(*captured_columns) == is_coded
    assert result_df.columns == ["a", "key", "b", "doubled"]
    assert collect_row_counts(result_df) == collect_row_counts(transform(input_df))
