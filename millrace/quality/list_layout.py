"""Parse contract documents that define fields and checks as lists, the layout other tools use.

See ``customer_contract.yaml`` for an example. Purely descriptive sections are ignored.
"""

from collections.abc import Mapping


def is_list_layout(document: Mapping) -> bool:
    """Return whether a document uses the list layout rather than the native mapping layout."""
    return "schema" in document


def to_mapping_layout(document: Mapping) -> dict:
    """Convert a list-layout contract document to the native mapping layout."""
    schema = document["schema"]
    quality = document.get("quality") or {}
    constraints = schema.get("constraints") or {}
    checks = {}
    for position, entry in enumerate(quality.get("checks") or [], start=1):
        check = _convert_check(entry)
        name = entry.get("name") or "_".join([*check["columns"], entry["type"]])
        checks[f"{name}_{position}" if name in checks else name] = check
    return {
        "name": (document.get("info") or {}).get("title", "dataset"),
        "fields": {entry["name"]: _convert_field(entry) for entry in schema["fields"]},
        "key": constraints.get("primaryKey") or [],
        "foreign_keys": [
            {
                "columns": entry["fields"],
                "parent": entry["reference"]["dataset"],
                "parent_columns": entry["reference"]["fields"],
            }
            for entry in constraints.get("foreignKeys") or []
        ],
        "checks": checks,
    }


def _convert_field(entry: Mapping) -> dict:
    checks = (entry.get("quality") or {}).get("checks") or []
    rules = {check["type"]: check.get("values", check.get("value")) for check in checks}
    if len(rules) < len(checks):
        raise ValueError(f"field {entry['name']} lists a type of check twice")
    required = "not_null" in rules
    rules.pop("not_null", None)
    return {"type": entry["type"], "required": required, "rules": rules}


def _convert_check(entry: Mapping) -> dict:
    is_custom = entry["type"] == "custom"
    return {
        "kind": "sql" if is_custom else entry["type"],
        "threshold": entry.get("threshold", 0 if is_custom else 1),
        "columns": [entry["field"]] if "field" in entry else entry.get("fields", []),
        "values": entry.get("validValues", []),
        "sql": entry.get("sql", ""),
        "severity": entry.get("severity", "error"),
    }
