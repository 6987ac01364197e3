"""Create the two stored tables in the session catalog, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnsentry.schemas import ANOMALIES_TABLE, TABLE_COLUMNS, TRANSACTIONS_TABLE


def _ddl(table: str) -> str:
    parts = []
    for c in TABLE_COLUMNS[table]:
        piece = f"`{c.name}` {c.data_type.upper()}"
        if c.required:
            piece += " NOT NULL"
        if c.default == "now":
            piece += " DEFAULT current_timestamp()"
        elif c.default is not None:
            piece += f" DEFAULT '{c.default}'"
        if c.max_length:
            piece += f" COMMENT 'at most {c.max_length} characters'"
        parts.append(piece)
    return ", ".join(parts)


def create_tables(spark: SparkSession, location: str, database: str = "default",
                  existing: dict[str, DataFrame] | None = None) -> list[str]:
    """``CREATE TABLE IF NOT EXISTS`` for both tables as Parquet under ``location``.

    A table already in the catalog is left as it is, rows included.  Rows in
    ``existing`` (the live tables' current contents) seed a new table.
    Returns the names of the tables created now.
    """
    created = []
    for table in (TRANSACTIONS_TABLE, ANOMALIES_TABLE):
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(f"{database}.{table}"):
            continue
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(table)}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{table}'")
        if existing and table in existing:
            cols = [c.name for c in TABLE_COLUMNS[table]]
            existing[table].select(*cols).write.insertInto(f"{database}.{table}")
        created.append(table)
    return created


def describe_tables(spark: SparkSession, database: str = "default") -> DataFrame:
    """The columns that both tables have in the catalog, one row per column in order.

    Widths, keys and defaults are those declared for a column of that name; a
    column that isn't declared has none.
    """
    rows = []
    for table in (TRANSACTIONS_TABLE, ANOMALIES_TABLE):
        declared = {c.name: c for c in TABLE_COLUMNS[table]}
        for pos, field in enumerate(spark.table(f"`{database}`.`{table}`").schema, start=1):
            c = declared.get(field.name)
            rules = (c.max_length, c.required, c.is_key, c.default) if c else (None, False, False, None)
            rows.append((table, pos, field.name, field.dataType.simpleString(), *rules))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, max_length int, "
              "required boolean, is_key boolean, default_value string")
