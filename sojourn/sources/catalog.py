"""Manage databases, external tables and views in the session catalog without deleting data."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sojourn.sources.feeds import resolve_provider


def quoted(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier from one or more name parts."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {sql_literal(location)}"
    )


def describe_table(spark: SparkSession, table: str) -> dict | None:
    """Return a table's metadata, including its type, provider and location, or None if absent."""
    if not spark.catalog.tableExists(table):
        return None
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").collect()[0][0]
    )


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    file_format: str = "parquet",
    *,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    replace: bool = True,
) -> bool:
    """Register ``location`` as the external table ``table``.

    Without ``replace``, an existing table is only refreshed, so it keeps its schema even if the
    files have new columns. With ``replace``, a table with a matching definition has its location
    updated atomically, and any other is recreated. The schema is inferred unless ``schema`` is
    given. Returns True if the table was created or recreated, and so has no partitions yet.
    """
    existing = describe_table(spark, table)
    if existing and not replace:
        spark.catalog.refreshTable(table)
        return False
    if schema is not None:
        data_fields = [field for field in schema if field.name not in partition_by]
        schema = StructType(
            data_fields + [schema[column] for column in partition_by]
        ).toNullable()
    definition_matches = (
        existing is not None
        and existing["type"] == "EXTERNAL"
        and existing.get("partition_columns", []) == list(partition_by)
        and existing.get("provider") == resolve_provider(file_format)
        and spark.table(table).schema == schema
    )
    if definition_matches:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(location)}")
        return False
    if existing:
        _drop_table_or_view(spark, table, existing["type"])
    columns_ddl = f"({schema.toDDL()})" if schema else ""
    partition_clause = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
    spark.sql(
        f"CREATE TABLE {table} {columns_ddl} USING {resolve_provider(file_format)} "
        f"{partition_clause if partition_by else ''} LOCATION {sql_literal(location)}"
    )
    return True


def register_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view, replacing any view or external table with the same name."""
    existing = describe_table(spark, view)
    if existing and existing["type"] == "VIEW":
        spark.sql(f"ALTER VIEW {view} AS {query}")
        return
    if existing:
        _drop_table_or_view(spark, view, existing["type"])
    spark.sql(f"CREATE VIEW {view} AS {query}")


def get_table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """Return a property of a registered table, or None if it is not set."""
    return describe_table(spark, table).get("table_properties", {}).get(name)


def set_table_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    """Set a table property in the catalog."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({sql_literal(name)} = {sql_literal(value)})"
    )


def list_partitions(spark: SparkSession, table: str) -> list[str]:
    """List a table's partitions as ``column=value/column=value`` strings."""
    return [row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def sync_partitions(
    spark: SparkSession,
    table: str,
    current: Mapping[str, str | None],
    target: Mapping[str, str],
) -> None:
    """Add, relocate and drop catalog partitions to match ``target``. No files are modified."""
    if added := [
        f"{_partition_spec(partition)} LOCATION {sql_literal(target[partition])}"
        for partition in target.keys() - current
    ]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    for partition, location in target.items():
        if current.get(partition, location) != location:
            spark.sql(
                f"ALTER TABLE {table} {_partition_spec(partition)} SET LOCATION {sql_literal(location)}"
            )
    if dropped := [_partition_spec(partition) for partition in current.keys() - target]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(dropped)}")


def _drop_table_or_view(spark: SparkSession, name: str, table_type: str) -> None:
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is not an external table; replacing it could delete data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _partition_spec(partition: str) -> str:
    parts = (part.split("=") for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'{quoted(name)} = {sql_literal(value)}' for name, value in parts)})"
