"""Additive schema evolution: allow new columns, reject type changes and missing required columns."""

from collections.abc import Collection

from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised for a breaking schema change. ``faults`` maps column names to error messages."""

    def __init__(self, errors: dict[str, str]):
        super().__init__("; ".join(f"{name} {error}" for name, error in errors.items()))
        self.faults = errors


def evolve_schema(
    current: StructType, incoming: StructType, required: Collection[str] = ()
) -> StructType:
    """Return ``current`` plus the new columns of ``incoming``, or raise ``SchemaError``."""
    incoming_types = {field.name: field.dataType.simpleString() for field in incoming}
    errors = {}
    for field in current:
        expected_type = field.dataType.simpleString()
        if field.name not in incoming_types:
            if field.name in required:
                errors[field.name] = "is required but missing"
        elif incoming_types[field.name] != expected_type:
            errors[field.name] = (
                f"is {incoming_types[field.name]} instead of {expected_type}"
            )
    if errors:
        raise SchemaError(errors)
    return StructType(
        current.fields
        + [field for field in incoming if field.name not in current.names]
    )
