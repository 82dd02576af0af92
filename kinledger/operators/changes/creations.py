"""Derive catalog rows from the ``CREATE TABLE`` commands in the change log."""

import re
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, regexp_extract
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kinledger.operators.changes.settings import ExportSettings
from kinledger.sources.inputs import SCHEMAS

# Matches a comment, a quoted identifier, a string literal, punctuation, or a run of other non-space characters.
_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|"(?:[^"]|"")*"|'(?:[^']|'')*'|[(),]|(?:(?!--|/\*)[^\s(),"'])+""",
    re.DOTALL,
)

# Keywords that start a table constraint, and keywords that end a column's data type or default expression.
_TABLE_CONSTRAINTS = {"check", "constraint", "foreign", "like", "primary", "unique"}
_COLUMN_OPTIONS = set(
    "check collate constraint default generated not null primary references unique".split()
)


def table_creations(events: DataFrame, settings: ExportSettings) -> DataFrame:
    """Return a catalog row, with ``created_lsn`` and ``position``, per ``CREATE TABLE`` in a published schema."""
    catalog_schema = StructType.fromDDL(SCHEMAS["source_tables"])
    layout_type = StructType(
        [catalog_schema["primary_keys"], catalog_schema["column_defs"]]
    )
    arrow_type = to_arrow_type(layout_type)

    @arrow_udf(layout_type)
    def parse_layouts(commands: pa.Array) -> pa.Array:
        return pa.array(
            [parse_table_layout(command or "") for command in commands.to_pylist()],
            arrow_type,
        )

    schema_name, short_name = (
        regexp_extract("table_name", r"(?s)\A([^.]*)\.(.*)", group) for group in (1, 2)
    )
    is_published = schema_name.isin(*settings.schemas) & (
        col("table_name") != settings.ddl_table
    )
    create_events = events.where((col("command_tag") == "CREATE TABLE") & is_published)
    return create_events.withColumn("layout", parse_layouts("ddl_command")).select(
        "table_name",
        schema_name.alias("schema_name"),
        short_name.alias("short_name"),
        lit(0).cast("bigint").alias("size_bytes"),
        "layout.*",
        array().cast(catalog_schema["index_defs"].dataType).alias("index_defs"),
        col("lsn").alias("created_lsn"),
        "position",
    )


def parse_table_layout(command: str) -> dict[str, list]:
    """Parse a command's ``primary_keys`` and ``column_defs``; both are empty if it has no complete column list."""
    primary_keys, columns = [], {}
    for tokens in _tokenize_column_list(command):
        is_exclusion = tokens[0] == "exclude" and "".join(tokens[1:2]).startswith(
            ("(", "using")
        )
        is_column = tokens[0] not in _TABLE_CONSTRAINTS and not is_exclusion
        if is_column:
            columns.setdefault(_unquote_identifier(tokens[0]), tokens[1:])
        if ("primary", "key") in pairwise(tokens) and not primary_keys:
            key_items = (
                [tokens] if is_column else _tokenize_column_list(" ".join(tokens))
            )
            primary_keys = [_unquote_identifier(item[0]) for item in key_items]
    return {
        "primary_keys": primary_keys,
        "column_defs": [
            _parse_column_definition(name, tokens, primary_keys)
            for name, tokens in columns.items()
        ],
    }


def _tokenize_column_list(text: str) -> list[list[str]]:
    """Tokenize each item in the first parenthesized list.

    A nested parenthesized group is kept verbatim as one token; other unquoted tokens are lowercased.
    """
    items, depth, inner_start = [[]], 0, 0
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[0]
        depth += (token == "(") - (token == ")")
        if token == "(" and depth == 2:
            inner_start = match.start()
        elif token == ")" and depth == 0:
            return [item for item in items if item]
        elif depth != 1 or token.startswith(("(", "--", "/*")):
            continue
        elif token == ",":
            items.append([])
        elif token == ")":
            items[-1].append(text[inner_start : match.end()])
        else:
            items[-1].append(token if token[0] in "\"'" else token.lower())
    return []


def _unquote_identifier(token: str) -> str:
    return token[1:-1].replace('""', '"') if token.startswith('"') else token


def _parse_column_definition(
    name: str, tokens: list[str], primary_keys: list[str]
) -> dict[str, object]:
    def read_clause(start: int) -> list[str]:
        return list(
            takewhile(lambda token: token not in _COLUMN_OPTIONS, tokens[start:])
        )

    data_type = " ".join(token for token in read_clause(0) if not token.startswith("("))
    length_match = re.search(
        r"char[a-z]*\(\s*([0-9]{1,9})\s*\)", "".join(read_clause(0))
    )
    default_tokens = (
        read_clause(tokens.index("default") + 1) if "default" in tokens else []
    )
    return {
        "column_name": name,
        "data_type": data_type,
        "max_length": int(length_match[1]) if length_match else None,
        "is_nullable": name not in primary_keys
        and ("not", "null") not in pairwise(tokens),
        "is_unique": "unique" in tokens,
        "default_expr": " ".join(default_tokens) or None,
    }
