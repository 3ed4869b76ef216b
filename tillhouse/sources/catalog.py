"""Spark catalog views over published tables, so SQL and BI tools can query them without this library."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.types import StructField

from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, Table


def register_views(lake: Lake, tables: Sequence[Table], prefix: str = "") -> None:
    """Register a permanent view ``<prefix><layer>.<name>`` over each table's current data files.

    Repointing a view is a single catalog operation, and unlike a table location, it is not cached by readers.
    """
    for layer in {table.layer for table in tables}:
        lake.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(prefix + layer)}"
        )
    run_concurrently(
        lake.spark, (partial(_create_or_update_view, table, prefix) for table in tables)
    )


def refresh_views(lake: Lake, tables: Sequence[Table]) -> None:
    """Repoint views created by ``register_views``, under any prefix, to these tables' current data files.

    No new views are created, and views that point to another lake are left unchanged.
    """
    namespaces = [
        name.strip("`") for (name,) in lake.spark.sql("SHOW NAMESPACES").collect()
    ]
    for table in tables:
        for prefix in (
            name.removesuffix(table.layer)
            for name in namespaces
            if name.endswith(table.layer)
        ):
            if _is_lake_view(table, prefix):
                _create_or_update_view(table, prefix)


def _is_lake_view(table: Table, prefix: str) -> bool:
    """Return whether the table's view exists and points to files in the table's lake."""
    spark = table.lake.spark
    view_name = _qualified_view_name(table, prefix)
    if not spark.catalog.tableExists(view_name):
        return False
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {view_name}").collect()
    }
    return _quote_identifier(table.lake.folder.absolute_path() + "/{").removesuffix(
        "`"
    ) in details.get("View Text", "")


def _qualified_view_name(table: Table, prefix: str) -> str:
    return f"{_quote_identifier(prefix + table.layer)}.{_quote_identifier(table.name)}"


def _create_or_update_view(table: Table, prefix: str) -> None:
    spark = table.lake.spark
    view_name = _qualified_view_name(table, prefix)
    folders = [
        folder for folders in table.contents.partitions.values() for folder in folders
    ]
    source_clause, file_columns = "WHERE false", []
    if folders:
        # Merge schemas because older folders lack columns added to the table later.
        pattern = table.lake.folder.absolute_path() + "/{" + ",".join(folders) + "}"
        source_clause = (
            f"FROM parquet.{_quote_identifier(pattern)} WITH ('mergeSchema' = 'true')"
        )
        file_columns = (
            spark.sql(f"SELECT * {source_clause}").columns
            if len(folders) > 1
            else table.contents.schema.names
        )

    def to_select_expr(field: StructField) -> str:
        expr = (
            _quote_identifier(field.name)
            if field.name in file_columns
            else f"CAST(NULL AS {field.dataType.simpleString()})"
        )
        return f"{expr} AS {_quote_identifier(field.name)}"

    ddl_command = "ALTER" if spark.catalog.tableExists(view_name) else "CREATE"
    spark.sql(
        f"{ddl_command} VIEW {view_name} AS SELECT {', '.join(map(to_select_expr, table.contents.schema))} {source_clause}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
