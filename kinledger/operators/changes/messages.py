"""Convert CDC changes to Avro records whose schemas track the source tables.

Each table version has its own schema, which is backward compatible with all earlier versions: every column is
optional with a null default, and a renamed column lists its former names as aliases. Field names are never
reused, so the values of a dropped column cannot be read as those of a new column. Only a type change that
Avro cannot promote, such as string to number, requires reading a file with its writer schema.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    col,
    get,
    greatest,
    struct,
    when,
    zip_with,
)

from kinledger.functions.payloads import parse_json_fields
from kinledger.functions.source_types import fits_type, spark_type
from kinledger.functions.structs import get_map_values
from kinledger.operators.changes.log import join_effective_spans
from kinledger.operators.frames import with_columns_evaluated_once, iter_job_parameters

# The Avro type for each Spark type that a source column can have.
AVRO_TYPES = {
    "int": "int",
    "bigint": "long",
    "double": "double",
    "boolean": "boolean",
    "date": {"type": "int", "logicalType": "date"},
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
    "string": "string",
}
_ENVELOPE_FIELDS = {
    "lsn": "string",
    "change_type": "string",
    "commit_ts": "timestamp_ntz",
}


@dataclass(frozen=True)
class MessageField:
    """The Avro field that represents a source column in the row images."""

    name: str
    spark_type: str
    aliases: tuple[str, ...]


@dataclass(frozen=True)
class MessageSchema:
    """The schema of a table's messages at log positions greater than ``after``."""

    table_name: str
    version: int
    after: int | None
    fields: tuple[MessageField, ...]

    def as_json(self) -> str:
        """Return the Avro schema as JSON: an envelope with the after image and an optional before image."""
        row_fields = [
            {
                "name": field.name,
                "type": ["null", AVRO_TYPES[field.spark_type]],
                "default": None,
                "aliases": field.aliases,
            }
            for field in self.fields
        ]
        fields = [
            *(
                {"name": name, "type": ["null", AVRO_TYPES[data_type]]}
                for name, data_type in _ENVELOPE_FIELDS.items()
            ),
            {
                "name": "row",
                "type": {"type": "record", "name": "Row", "fields": row_fields},
            },
            {"name": "old_row", "type": ["null", "Row"], "default": None},
        ]
        namespace = ".".join(map(_sanitise_avro_name, self.table_name.split(".")))
        return json.dumps(
            {
                "type": "record",
                "name": "Change",
                "namespace": namespace,
                "fields": fields,
            }
        )

    def messages(self, changes: DataFrame) -> DataFrame:
        """Build the typed messages for this schema version from the output of :func:`with_message_cells`."""

        def build_row_image(cells_column: str) -> Column:
            values = (
                get(cells_column, i).try_cast(field.spark_type).alias(field.name)
                for i, field in enumerate(self.fields)
            )
            return struct(*values)

        version_changes = changes.filter(
            (col("table_name") == self.table_name) & col("after").eqNullSafe(self.after)
        )
        old_row = when(col("old_cells").isNotNull(), build_row_image("old_cells"))
        return version_changes.select(
            *_ENVELOPE_FIELDS,
            build_row_image("cells").alias("row"),
            old_row.alias("old_row"),
        )


def message_schemas(versions: DataFrame) -> list[MessageSchema]:
    """Return one message schema per table version, numbered from 1 within each table."""
    sorted_versions = iter_job_parameters(versions.orderBy("table_name", "after"))
    return [
        schema
        for _, group in groupby(sorted_versions, lambda row: row.table_name)
        for schema in _evolve_schemas(list(group))
    ]


def with_message_cells(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the schema version's ``after`` position, both row images as string arrays, and any rejection ``reason``."""
    parsed = with_columns_evaluated_once(
        changes,
        _new=parse_json_fields(col("row_data")),
        _old=parse_json_fields(col("old_data")),
    )
    images = {
        name: when(
            col(map_column).isNotNull(),
            get_map_values(col(map_column), col("columns.column_name")),
        )
        for name, map_column in (("cells", "_new"), ("old_cells", "_old"))
    }
    with_images = with_columns_evaluated_once(
        join_effective_spans(parsed, versions), **images
    )
    type_mismatches = (
        array_contains(zip_with(name, "columns.data_type", fits_type), False)
        for name in images
    )
    is_malformed = col("cells").isNull() | (
        col("old_data").isNotNull() & col("old_cells").isNull()
    )
    reason = when(is_malformed, "bad_json").when(
        greatest(*type_mismatches), "wrong_type"
    )
    return with_images.select(
        *changes.columns, "after", *images, reason.alias("reason")
    )


def _evolve_schemas(versions: Sequence[Row]) -> list[MessageSchema]:
    column_id_by_name: dict[str, str] = {}
    schemas = []
    for version_number, version in enumerate(versions, start=1):
        fields = []
        for column in version.columns:
            base_name, column_id = (
                _sanitise_avro_name(column.column_name),
                column.column_id,
            )
            candidates = (
                base_name if suffix == 1 else f"{base_name}_{suffix}"
                for suffix in count(1)
            )
            name = next(
                candidate
                for candidate in candidates
                if column_id_by_name.setdefault(candidate, column_id) == column_id
            )
            aliases = tuple(
                alias
                for alias, owner_id in column_id_by_name.items()
                if owner_id == column_id and alias != name
            )
            fields.append(MessageField(name, spark_type(column.data_type), aliases))
        schemas.append(
            MessageSchema(
                version.table_name, version_number, version.after, tuple(fields)
            )
        )
    return schemas


def _sanitise_avro_name(name: str) -> str:
    return re.sub(r"\W|\A(?=\d)|\A\Z", "_", name, flags=re.ASCII)
