"""Serialize and parse ``schema.yml``, the sidecar file that describes a full export.

The file is YAML in which every value is written as one line of JSON, so that it can be read with or
without a YAML library::

    table: {"schema": "public", "name": "users", "row_count": 2}
    columns:
      - {"name": "id", "type": "bigint", "nullable": false, "primary_key": true}
    metadata: {"exported_at": "2025-03-11T10:00:00Z"}
"""

import json
import re

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

SCHEMA_FILE = "schema.yml"

# Characters that JSON leaves unescaped but YAML forbids or treats as line breaks.
_UNPRINTABLE = re.compile(
    r"[\x7f-\x9f\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\U0000fffe\U0000ffff]"
)


def render_description(description: dict) -> str:
    """Serialize a schema description to YAML. Each section is an object or a list of objects."""
    lines = []
    for section, content in description.items():
        if content and isinstance(content, list):
            lines += [
                f"{section}:",
                *(f"  - {_to_single_line_json(item)}" for item in content),
            ]
        else:
            lines.append(f"{section}: {_to_single_line_json(content)}")
    return "\n".join(lines) + "\n"


def parse_description(text: str) -> dict:
    """Parse the YAML produced by :func:`render_description`."""
    description, items = {}, []
    for line in text.splitlines():
        if line.startswith("  - "):
            items.append(json.loads(line.removeprefix("  - ")))
        else:
            section, content = line.split(":", 1)
            items = description[section] = json.loads(content or "[]")
    return description


@arrow_udf(StringType())
def description_text(as_json: pa.Array) -> pa.Array:
    """Apply :func:`render_description` to a column of JSON documents."""
    return pa.array(
        [render_description(json.loads(document)) for document in as_json.to_pylist()],
        pa.string(),
    )


@arrow_udf(StringType())
def description_json(texts: pa.Array) -> pa.Array:
    """Convert a column of YAML produced by :func:`description_text` back to JSON."""
    return pa.array(
        [json.dumps(parse_description(text)) for text in texts.to_pylist()], pa.string()
    )


def _to_single_line_json(value: object) -> str:
    return _UNPRINTABLE.sub(
        lambda match: f"\\u{ord(match[0]):04x}", json.dumps(value, ensure_ascii=False)
    )
