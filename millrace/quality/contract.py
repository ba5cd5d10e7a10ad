"""Data contracts: documents that declare a table's fields, rules, checks and service levels."""

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from importlib import import_module, resources
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.casts import parse_text
from millrace.functions.text import is_full_match
from millrace.quality.list_layout import is_list_layout, to_mapping_layout
from millrace.storage.schema import evolve_schema

_ISO_8601 = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"


def _has_time_format(value: Column, layout: str) -> Column:
    if layout == "iso8601":
        valid = (
            is_full_match(value, _ISO_8601) & value.try_cast("timestamp").isNotNull()
        )
    elif layout in ("date", "yyyy-MM-dd"):
        valid = parse_text(value, "date", padding="").isNotNull()
    else:
        valid = F.try_to_timestamp(value, F.lit(layout)).isNotNull()
    return F.when(value.isNotNull(), valid)


# Each kind of rule gives a condition that is false for an offending value and null for null.
_RULE_VALIDATORS = {
    "pattern": is_full_match,
    "min_length": lambda value, least: F.length(value) >= least,
    "max_length": lambda value, most: F.length(value) <= most,
    "length": lambda value, exact: F.length(value) == exact,
    "enum": lambda value, choices: value.isin(choices),
    "min": lambda value, least: value >= Decimal(str(least)),
    "max": lambda value, most: value <= Decimal(str(most)),
    "format": _has_time_format,
}
CHECK_KINDS = ("completeness", "validity", "uniqueness", "freshness", "sql")


@dataclass(frozen=True)
class Field:
    """A column: its type and its rules."""

    type: str
    required: bool = True
    rules: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := sorted(set(self.rules) - set(_RULE_VALIDATORS)):
            raise ValueError(
                f"unknown kinds of rule {unknown}; use {sorted(_RULE_VALIDATORS)}"
            )

    def conditions(self, value: Column) -> dict[str, Column]:
        """Each rule's condition by its kind. A null breaks only ``not_null``."""
        presence = {"not_null": value.isNotNull()} if self.required else {}
        return presence | {
            kind: _RULE_VALIDATORS[kind](value, arg) for kind, arg in self.rules.items()
        }


@dataclass(frozen=True)
class ForeignKey:
    """Columns whose values, unless one is null, the ``parent`` dataset must know."""

    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str]


@dataclass(frozen=True)
class Check:
    """A measurement of the whole table and the threshold that it has to meet.

    A validity check goes by its own ``values`` or, without any, by the rules of its field.
    """

    kind: str
    threshold: float
    columns: Sequence[str] = ()
    sql: str = ""
    severity: str = "error"
    values: Sequence[Any] = ()

    def __post_init__(self):
        if self.kind not in CHECK_KINDS:
            raise ValueError(
                f"unknown kind of check {self.kind!r}; use {sorted(CHECK_KINDS)}"
            )


@dataclass(frozen=True)
class DataContract:
    """A parsed contract document. ``portfolio_contract.toml`` shows every section."""

    name: str
    fields: Mapping[str, Field]
    key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    row_rules: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, Check] = field(default_factory=dict)
    service_levels: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        users = [*self.foreign_keys, *self.checks.values()]
        named = {*self.key, *(name for user in users for name in user.columns)}
        if unknown := sorted(named - set(self.fields)):
            raise ValueError(
                f"the contract {self.name} checks the unknown fields {unknown}"
            )

    @classmethod
    def from_document(cls, document: Mapping) -> "DataContract":
        """Build a contract from a document of either layout, refusing unknown kinds and fields."""
        if is_list_layout(document):
            document = to_mapping_layout(document)
        fields = {name: Field(**entry) for name, entry in document["fields"].items()}
        checks = {
            name: Check(**entry) for name, entry in document.get("checks", {}).items()
        }
        foreign_keys = [
            ForeignKey(**entry) for entry in document.get("foreign_keys", [])
        ]
        return cls(
            **{
                **document,
                "fields": fields,
                "checks": checks,
                "foreign_keys": foreign_keys,
            }
        )

    @classmethod
    def load(cls, path: str | Path) -> "DataContract":
        """Read a TOML, JSON or, if PyYAML is installed, YAML document."""
        path = Path(path)
        if path.suffix in (".yaml", ".yml"):
            parse = import_module("yaml").safe_load
        else:
            parse = json.loads if path.suffix == ".json" else tomllib.loads
        return cls.from_document(parse(path.read_text(encoding="utf-8")))

    def schema(self) -> StructType:
        """The declared columns and their types."""
        columns = (
            f"`{name}` {declared.type}" for name, declared in self.fields.items()
        )
        return StructType.fromDDL(", ".join(columns))

    def required_columns(self) -> list[str]:
        """The columns that every delivery must have."""
        return [name for name, declared in self.fields.items() if declared.required]

    def check_schema(self, rows: DataFrame) -> None:
        """Raise ``SchemaError`` if a required column is missing or a type differs."""
        evolve_schema(self.schema(), rows.schema, self.required_columns())

    def field_conditions(self) -> dict[tuple[str, str], Column]:
        """The condition of every field rule, by field name and kind of rule."""
        return {
            (name, kind): condition
            for name, declared in self.fields.items()
            for kind, condition in declared.conditions(F.col(name)).items()
        }

    def row_conditions(self) -> dict[str, Column]:
        """Everything that one row has to meet, by a name fit for an error report."""
        on_fields = {
            ".".join(label): holds for label, holds in self.field_conditions().items()
        }
        return on_fields | {name: F.expr(text) for name, text in self.row_rules.items()}

    def with_rule(self, name: str, kind: str, argument: Any) -> "DataContract":
        """A copy in which one rule of one field is added or replaced."""
        changed = replace(
            self.fields[name], rules={**self.fields[name].rules, kind: argument}
        )
        return replace(self, fields={**self.fields, name: changed})


def portfolio_contract() -> DataContract:
    """The contract of the portfolio, which ships with the library."""
    document = resources.files(__package__).joinpath("portfolio_contract.toml")
    return DataContract.from_document(
        tomllib.loads(document.read_text(encoding="utf-8"))
    )


def customer_contract() -> DataContract:
    """The contract of the customer extracts, which ships with the library. It needs PyYAML."""
    document = resources.files(__package__).joinpath("customer_contract.yaml")
    parsed = import_module("yaml").safe_load(document.read_text(encoding="utf-8"))
    return DataContract.from_document(parsed)
