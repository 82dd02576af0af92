"""Track each table's schema evolution through the log and migrate rows between schema versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    forall,
    get,
    isnotnull,
    lead,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from kinledger.functions.clock import format_timestamp_seconds
from kinledger.functions.structs import build_struct, get_map_values, bind_once
from kinledger.operators.changes.log import join_effective_spans, filter_by_tables
from kinledger.operators.frames import materialise_small_df, with_json_fields
from kinledger.sources.schema_files import description_text

_ALTER_CLAUSE_PATTERNS = (
    r"add column \w+ \w+",
    r"drop column \w+",
    r"rename column \w+ to \w+",
    r"alter column \w+ type \w+",
)
_COLUMN_CHANGE_PATTERN = (
    rf"(?U)\A\s*alter table \S+ ({'|'.join(_ALTER_CLAUSE_PATTERNS)})\s*;?\s*\z".replace(
        " ", r"\s+"
    )
)


def column_changes(events: DataFrame) -> DataFrame:
    """Parse DDL events that add, drop, rename or retype one column into a ``change`` struct with its ``position``."""
    clauses = events.withColumn(
        "clause", regexp_extract(lower("ddl_command"), _COLUMN_CHANGE_PATTERN, 1)
    )
    tokens = split("clause", r"(?U)\s+")
    change = struct(
        "lsn",
        get(tokens, 0).alias("action"),
        get(tokens, 2).alias("name"),
        element_at(tokens, -1).alias("argument"),
    )
    return clauses.filter(col("clause") != "").select(
        "table_name", "position", change.alias("change")
    )


def schema_versions(tables: DataFrame, events: DataFrame) -> DataFrame:
    """Return each table's ``columns`` per version, valid for ``after < position <= until``; null means unbounded.

    Each column has its catalog fields, the ``changed_lsn`` of its last modification, and a ``column_id`` that is
    stable across renames: its name in the catalog, or the LSN that added it.
    """
    changes = tables.select("table_name").unionByName(
        column_changes(events), allowMissingColumns=True
    )
    # This window covers only a table's column changes, never its data rows.
    table_window = Window.partitionBy("table_name").orderBy("position")
    versions = filter_by_tables(changes, tables, "column_defs").select(
        "table_name",
        col("position").alias("after"),
        lead("position").over(table_window).alias("until"),
        aggregate(
            collect_list("change").over(table_window),
            _catalog_columns(),
            _apply_column_change,
        ).alias("columns"),
    )
    return materialise_small_df(versions)


def get_initial_schema_versions(tables: DataFrame) -> DataFrame:
    """Return the :func:`schema_versions` before any DDL is applied."""
    null_bounds = (_null("bigint").alias(bound) for bound in ("after", "until"))
    return tables.select(
        "table_name", *null_bounds, _catalog_columns().alias("columns")
    )


def get_latest_columns(versions: DataFrame) -> DataFrame:
    """Return the ``columns`` of each table's latest schema version."""
    return versions.filter(col("until").isNull()).select("table_name", "columns")


def with_migrated_cells(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``cells``: the ``row_data`` values migrated from the schema at ``position`` to the row's target ``columns``."""
    source_schemas = versions.selectExpr(
        "table_name",
        "after",
        "until",
        "columns.column_id AS _ids",
        "columns.column_name AS _names",
    )
    # Extract the IDs first to avoid carrying the full column definitions on every row.
    with_target_ids = rows.withColumn("_wanted", col("columns.column_id"))
    parsed = join_effective_spans(
        with_json_fields(with_target_ids, _fields=col("row_data")), source_schemas
    )
    source_values = get_map_values(col("_fields"), col("_names"))
    target_ids = col("_wanted")
    migrated_values = bind_once(
        map_from_arrays("_ids", source_values),
        lambda value_by_id: get_map_values(value_by_id, target_ids),
    )
    cells = when(col("_ids") == target_ids, source_values).otherwise(migrated_values)
    return parsed.select(*rows.columns, cells.alias("cells"))


def evolve_catalog(tables: DataFrame) -> DataFrame:
    """Update catalog rows to the schema in ``columns``: rename key and index columns, and remove indexes on dropped ones."""
    name_by_id = map_from_arrays("columns.column_id", "columns.column_name")

    def resolve_names(names: Column) -> Column:
        return transform(names, lambda name: name_by_id[name])

    indexes = transform(
        "index_defs",
        lambda index: index.withField(
            "column_names", resolve_names(index["column_names"])
        ),
    )
    return tables.withColumns(
        {
            "column_defs": col("columns"),
            "primary_keys": array_compact(resolve_names(col("primary_keys"))),
            "index_defs": F.filter(
                indexes, lambda index: forall(index["column_names"], isnotnull)
            ),
        }
    )


def describe_columns(tables: DataFrame) -> DataFrame:
    """Return one row per catalog column, with its primary key flag and index count. Requires ``row_count``."""
    columns = tables.select("*", posexplode("column_defs").alias("index", "column"))
    name = col("column.column_name")
    indexes = F.filter(
        "index_defs", lambda index: array_contains(index["column_names"], name)
    )
    return columns.select(
        "table_name",
        (col("index") + 1).alias("ordinal"),
        "column.*",
        array_contains("primary_keys", name).alias("is_primary_key"),
        size(indexes).alias("index_count"),
        "row_count",
    )


def render_schema_file() -> Column:
    """Render ``schema.yml`` for a catalog row with a ``row_count``, using ``batch_timestamp`` as the export time."""

    def build_column_entry(column: Column) -> Column:
        return build_struct(
            name=column["column_name"],
            type=column["data_type"],
            length=column["max_length"],
            nullable=column["is_nullable"],
            primary_key=array_contains("primary_keys", column["column_name"]),
            unique=column["is_unique"],
            default=column["default_expr"],
        )

    def build_index_entry(index: Column) -> Column:
        return build_struct(
            name=index["index_name"],
            columns=index["column_names"],
            unique=index["is_unique"],
        )

    def build_unique_constraint(column_name: Column) -> Column:
        constraint_name = concat_ws("_", lit("uk"), "short_name", column_name)
        return build_struct(
            name=constraint_name, type=lit("unique"), columns=array(column_name)
        )

    pk_constraint = build_struct(
        name=concat(lit("pk_"), "short_name"),
        type=lit("primary_key"),
        columns=col("primary_keys"),
    )
    unique_columns = F.filter("column_defs", lambda column: column["is_unique"])[
        "column_name"
    ]
    description = build_struct(
        table=build_struct(
            schema=col("schema_name"),
            name=col("short_name"),
            row_count=col("row_count"),
        ),
        columns=transform("column_defs", build_column_entry),
        indexes=transform("index_defs", build_index_entry),
        constraints=concat(
            array(pk_constraint), transform(unique_columns, build_unique_constraint)
        ),
        metadata=build_struct(
            exported_at=concat(
                format_timestamp_seconds(col("batch_timestamp")), lit("Z")
            )
        ),
    )
    return description_text(to_json(description))


def _catalog_columns() -> Column:
    return transform(
        "column_defs",
        lambda column: column.withField("column_id", column["column_name"]).withField(
            "changed_lsn", _null("string")
        ),
    )


def _apply_column_change(columns: Column, change: Column) -> Column:
    """Apply one change to the column definitions. No-op if it targets a missing column or would duplicate a name."""
    action, name, argument, lsn = (
        change[field] for field in ("action", "name", "argument", "lsn")
    )

    def is_name_available(new_name: Column) -> Column:
        return ~array_contains(columns["column_name"], new_name)

    def update_column(**fields: Column) -> Column:
        def update_if_matched(column: Column) -> Column:
            updated = column.withField("changed_lsn", lsn)
            for field, value in fields.items():
                updated = updated.withField(field, value)
            return when(column["column_name"] == name, updated).otherwise(column)

        return transform(columns, update_if_matched)

    new_column = struct(
        name.alias("column_name"),
        argument.alias("data_type"),
        _null("int").alias("max_length"),
        lit(True).alias("is_nullable"),
        lit(False).alias("is_unique"),
        _null("string").alias("default_expr"),
        lsn.alias("column_id"),
        lsn.alias("changed_lsn"),
    )
    return (
        when(
            (action == "add") & is_name_available(name),
            array_append(columns, new_column),
        )
        .when(
            action == "drop",
            F.filter(columns, lambda column: column["column_name"] != name),
        )
        .when(
            (action == "rename") & is_name_available(argument),
            update_column(column_name=argument),
        )
        .when(
            action == "alter",
            update_column(data_type=argument, max_length=_null("int")),
        )
        .otherwise(columns)
    )


def _null(data_type: str) -> Column:
    return lit(None).cast(data_type)
