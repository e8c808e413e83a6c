"""Table specifications: columns, defaults, keys, foreign keys and check constraints.

Parquet enforces none of these. They are defined here as plain data, and `operators.integrity` enforces
them with Spark jobs.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from graphlib import TopologicalSorter

from pyspark.sql.types import StructType

# Sentinel default that resolves to the timestamp of the run that writes the row.
LOAD_TIME = "load time"
# Matches partition expressions that are monotonically non-decreasing in time: `year`, `to_date` and `trunc`.
TIME_PARTITION_PATTERN = re.compile(r"(?:year|to_date)\((\w+)\)|trunc\((\w+), '\w+'\)")


class OnDelete(StrEnum):
    """The referential action applied to a child row when its parent is deleted.

    `DANGLE` takes no action. Existing rows may be orphaned, and only appended rows are validated.
    """

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"
    DANGLE = "dangle"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `type` is a Spark SQL type and `default` is a SQL expression or `LOAD_TIME`. `max_length` counts
    code points, and `padded` strings are space-padded to that length. A `generated` column is an ID
    that `loading.insert` assigns to rows without one. `backfill` is the SQL literal returned for
    files written before the column was added.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    padded: bool = False
    default: str | None = None
    generated: bool = False
    backfill: str | None = None


@dataclass(frozen=True)
class Check:
    """A named row-level CHECK constraint. It is violated only when the condition is false, so null passes."""

    name: str
    condition: str

    @classmethod
    def one_of(cls, name: str, column: str, values: Iterable[str]) -> Check:
        """Build a check that `column` exactly matches one of `values`."""
        return cls(name, f"{column} IN ({', '.join(map(repr, values))})")


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null value of `column` exists in `parent_column` of the `parent` table."""

    column: str
    parent: str
    parent_column: str
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    `natural_key` is not a constraint: inserts without IDs use it to match existing rows.
    `partitioning` is the partition column and its SQL expression, used when a write specifies no layout.
    Compaction clusters rows by the `clustering` columns, falling back to the primary key.
    """

    name: str
    fields: tuple[Field, ...] = ()
    primary_key: tuple[str, ...] = ()
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    checks: tuple[Check, ...] = ()
    natural_key: tuple[str, ...] = ()
    partitioning: tuple[str, str] | None = None
    clustering: tuple[str, ...] = ()

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> TableSpec:
        """Build a spec with the given schema and no constraints."""
        return cls(
            name,
            tuple(
                Field(column.name, column.dataType.simpleString()) for column in schema
            ),
        )

    @classmethod
    def from_json(cls, payload: dict) -> TableSpec:
        return cls(
            payload["name"],
            tuple(Field(**field) for field in payload["fields"]),
            tuple(payload["primary_key"]),
            tuple(tuple(key) for key in payload["unique_keys"]),
            tuple(
                ForeignKey(**{**fk, "on_delete": OnDelete(fk["on_delete"])})
                for fk in payload["foreign_keys"]
            ),
            tuple(Check(**check) for check in payload["checks"]),
            tuple(payload.get("natural_key", ())),
            tuple(payload.get("partitioning") or ()) or None,
            tuple(payload.get("clustering", ())),
        )

    def to_json(self) -> dict:
        return asdict(self)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def keys(self) -> list[tuple[str, ...]]:
        """The primary key, if there is one, and the unique keys."""
        return [key for key in (self.primary_key, *self.unique_keys) if key]

    @property
    def own_links(self) -> list[ForeignKey]:
        """The self-referencing foreign keys that cascade on delete."""
        return [
            fk
            for fk in self.foreign_keys
            if (fk.parent, fk.on_delete) == (self.name, OnDelete.CASCADE)
        ]

    @property
    def time_column(self) -> str | None:
        """The source column of the partition expression, or None if the table is not partitioned by time."""
        time_match = self.partitioning and TIME_PARTITION_PATTERN.fullmatch(
            self.partitioning[1]
        )
        return time_match[time_match.lastindex] if time_match else None

    def requiring(self, columns: Collection[str]) -> TableSpec:
        """Return a copy with `columns` marked as required, ignoring any that are not in the table."""
        fields = (
            replace(field, required=field.required or field.name in columns)
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def with_field(self, field: Field) -> TableSpec:
        """Return the spec with `field` appended, unless a column of that name already exists."""
        return (
            self
            if field.name in self.columns
            else replace(self, fields=(*self.fields, field))
        )

    def with_check(self, check: Check) -> TableSpec:
        """Return a copy with `check` added, replacing any check of the same name."""
        return replace(
            self,
            checks=(
                *(existing for existing in self.checks if existing.name != check.name),
                check,
            ),
        )

    def linked_only_to(self, parents: Collection[str]) -> TableSpec:
        """Return a copy that keeps only the foreign keys referencing `parents`."""
        return replace(
            self,
            foreign_keys=tuple(fk for fk in self.foreign_keys if fk.parent in parents),
        )


def topological_levels(specs: Iterable[TableSpec]) -> Iterator[list[TableSpec]]:
    """Yield groups of tables in dependency order, parents first. Self-references are the only cycles allowed."""
    specs_by_name = {spec.name: spec for spec in specs}
    sorter = TopologicalSorter(
        {
            name: [fk.parent for fk in spec.foreign_keys if fk.parent != name]
            for name, spec in specs_by_name.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        yield [specs_by_name[name] for name in ready]
        sorter.done(*ready)
