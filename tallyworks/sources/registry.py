"""Runtime lookup of message schemas in a table with the ``schema_registry`` schema."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col


@dataclass(frozen=True)
class MessageSchema:
    """A registered JSON Schema for a flat object: property types, required properties and whether extras are valid."""

    schema_id: int
    version: int
    member_types: Mapping[str, str]
    allows_other_members: bool
    required: frozenset[str]

    @classmethod
    def from_row(cls, row: Row) -> "MessageSchema":
        json_schema = json.loads(row.schema_text)
        member_types = {
            name: member["type"]
            for name, member in json_schema.get("properties", {}).items()
        }
        allows_additional = json_schema.get("additionalProperties") is not False
        return cls(
            row.schema_id,
            row.schema_version,
            member_types,
            allows_additional,
            frozenset(json_schema.get("required", [])),
        )


def list_schema_versions(registry: DataFrame, subject: str) -> list[MessageSchema]:
    """Return all registered schema versions for ``subject``, oldest first."""
    rows = registry.filter(col("subject") == subject).collect()
    if not rows:
        raise LookupError(f"No schema is registered for subject {subject!r}")
    return sorted(map(MessageSchema.from_row, rows), key=lambda schema: schema.version)


def get_latest_schema(registry: DataFrame, subject: str) -> MessageSchema:
    """Return the highest registered schema version for ``subject``."""
    return list_schema_versions(registry, subject)[-1]
