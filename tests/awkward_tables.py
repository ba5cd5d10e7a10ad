"""Small input tables sampled from pools of edge-case values, to cover their combinations.

All names, identifiers and malformed responses in this module are synthetic test data.
"""

import base64
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.datasets import SCHEMAS

MAX_INT = 2**31 - 1
MIB = 1024 * 1024
CUSTOMERS = [
    *["CUST-00007"] * 4,
    "CUST-00001",
    "CUST-123456",
    " CUST-00001",
    "CUST-00002\n",
    "",
    None,
]
MATERIALS = [*["MAT-00001"] * 4, "MAT-00002", "MAT-00003", "mat-9", "", None]
VENDORS = [
    *["VEND-001"] * 3,
    "VEND-002",
    "VEND-003",
    "VEND-\U0001f69a",
    "VEND-！",
    "",
    None,
]
FUNDS = ["Río Uno", " río \t uno\r\n", "RÍO UNO", 'O\'Dos, "b"\\', " \v", "", None]
SEGMENTS = ["RETAIL", "EXPORT", "", None]
CATEGORIES = ["FOOD", "TOOLS", None]
TEXTS = [
    "urgent",
    "URGENT",
    "100 %",
    'owner\'s, "x"\r\ny\\',
    " pad ",
    "\\N",
    "é" * 501,
    "",
    None,
]
# Boundary values around every cutoff, and inside New York's March 2025 DST gap.
TIMES = [
    datetime.fromisoformat(text) + timedelta(microseconds=offset_us)
    for text in (
        "2025-03-09 02:30",
        "2025-06-01 00:00",
        "2025-06-01 02:00",
        "2025-06-01 14:00",
        "2025-06-15 00:00",
        "2025-06-18 12:00",
        "2025-06-19 10:00",
        "2025-06-19 12:00",
        "2025-06-30 00:00",
    )
    for offset_us in (-1, 0, 1)
]
UPDATE_TIMES = [
    *TIMES,
    *(datetime(year, 7, 1) for year in (1999, 2023, 2024, 2026)),
    None,
    None,
]


def _decimals(*values: str) -> list:
    return [*map(Decimal, values), None]


PORTFOLIO_VALUE_POOLS = {
    "customer_id": CUSTOMERS,
    "material_code": MATERIALS,
    "vendor_id": VENDORS,
    "is_eligible": [True, True, True, False, None],
    "eligibility_reason": [*TEXTS, None, None, None],
    "price": _decimals(
        "10.00", "10.00", "0.05", "7.77", "0", "-3.35", "9999999.99", "99999999.99"
    ),
    "currency": ["USD", "USD", "USD", "EUR", "usd", "", None],
    "discount_percentage": _decimals("0", "10", "10", "50", "100", "-999.99"),
    "tax_rate": _decimals("0", "19", "19", "100", "999.99"),
    "last_updated": UPDATE_TIMES,
}


class _RandomRowGenerator(random.Random):
    def row(self, pools: dict) -> dict:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def rows(
        self, count: int, id_column: str, pools: dict, repeats: int = 0
    ) -> list[dict]:
        ids = self.sample(range(-5, 10 * count), count)
        rows = [{id_column: row_id, **self.row(pools)} for row_id in ids]
        return rows + self.choices(rows, k=repeats)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_master_data(rng: _RandomRowGenerator) -> dict[str, list[dict]]:
    validity_dates = [None, None, date(2025, 6, 30), date(2025, 7, 1), date(2025, 7, 2)]
    rule_pools = {
        "rule_kind": ["eligibility", "pricing", "Pricing"],
        "segment": SEGMENTS,
        "category": CATEGORIES,
        "vendor_id": [*VENDORS, None],
        "priority": [1, 2, MAX_INT, -MAX_INT - 1],
        "is_eligible": [True, False, None],
        "reason": ["listed", "", None],
        "discount_percentage": _decimals("5", "33.33"),
        "valid_from": validity_dates,
        "valid_to": validity_dates,
    }
    offer_pools = {
        "vendor_id": VENDORS,
        "material_code": MATERIALS,
        "sales_org": ["S1", "S2", "", None],
        "list_price": PORTFOLIO_VALUE_POOLS["price"],
        "currency": ["USD", None],
    }
    material_pools = {"category": CATEGORIES, "is_active": [True, False, None]}
    return {
        "countries": [
            {"country_code": "XA", "country_name": "Aland", "tax_rate": Decimal(19)}
        ],
        "material_catalog": [
            {"material_code": code, **rng.row(material_pools)}
            for code in ("MAT-00001", "MAT-00002", "MAT-00004", "")
        ],
        "vendor_products": rng.rows(80, "offer_id", offer_pools),
        "commercial_rules": rng.rows(90, "rule_id", rule_pools),
    }


def _generate_customer_records(rng: _RandomRowGenerator) -> list[dict]:
    customer_ids = CUSTOMERS * 2 + [f"C{i}" for i in range(40)]
    tokens = [*(f"t{i}" for i in range(60)), "T 1", "É", "é", " ", *[None] * 120]
    pools = {
        "extracted_at": TIMES[:9],
        "customer_id": customer_ids,
        "full_name": FUNDS,
        "birth_date": [
            "2000-02-29",
            "1900-02-29",
            " 1990-01-02 ",
            "\t1990-01-02",
            "1990-1-2",
            None,
        ],
        "country_code": ["XA", "X A\t", "xa", " ", None],
        "sales_org": ["S1", "S1", "S2", "S3", "", None],
        "source_system": ["ERP", "MOBILE", "erp", None],
        "segment": SEGMENTS,
        "account_status": ["ACTIVE", "ACTIVE", "DELETED", "deleted", None],
        "parent_customer_id": [*customer_ids, "nobody", None, None],
        "tax_number": tokens,
        "email": tokens,
        "credit_limit": [
            "-1.005",
            "+2",
            "9999999999.995",
            "1.",
            ".5",
            "1e3",
            "\v3.1\n",
            "",
            None,
        ],
        "payment_days": [
            "030",
            "+15",
            "7.5",
            "2147483648",
            "-2147483648",
            "٣",
            "1\n",
            "",
            None,
        ],
        "notes": TEXTS,
    }
    return rng.rows(160, "record_id", pools, repeats=20)


def _generate_snapshots(rng: _RandomRowGenerator) -> list[dict]:
    days = [11, 15, 15, 17, 19, 19, 20, 22, 24, 25, 28, 30]
    tags_by_index = {
        1: ["archive", "gold"],
        3: ["gold", None, "gold"],
        4: ["silver", "export"],
        6: ["store", ""],
        11: ["audit"],
    }
    noon_offset = timedelta(hours=12, milliseconds=700)
    return [
        {
            "snapshot_id": snapshot_id,
            "committed_at": datetime(2025, 6, day) + noon_offset * (day == 19),
            "commit_kind": "append",
            "consumer_tags": tags_by_index.get(index, []),
        }
        for index, (day, snapshot_id) in enumerate(
            zip(days, rng.sample(range(-3, 9), 12))
        )
    ]


def _generate_changelog(
    rng: _RandomRowGenerator, snapshot_ids: list[int]
) -> list[dict]:
    base_rows = [rng.row(PORTFOLIO_VALUE_POOLS) for _ in range(150)]
    pools = {
        "commit_snapshot_id": snapshot_ids,
        "change_type": [*["INSERT"] * 4, *["DELETE"] * 3, "other"],
    }
    changes = []
    for _ in range(700):
        change = rng.choice(base_rows) | rng.row(pools)
        if rng.random() < 0.3:
            change["last_updated"] = TIMES[-5]
        changes.append(
            change
            | {"change_ordinal": snapshot_ids.index(change["commit_snapshot_id"])}
        )
    return changes + rng.choices(changes, k=20) * 5


def _generate_requests(rng: _RandomRowGenerator) -> list[dict]:
    incompressible_payload = base64.b64encode(rng.randbytes(420_000)).decode()
    pools = {
        "load_no": [2, 3, 7],
        "request_kind": ["put", "put", "put", "put", "delete", "PUT"],
        "pk": ["a", "ab", "A", "é", "", None],
        "sk": ["b", "bc", "c", "d", "e", "f", "", None],
        "gsi1_pk": ["x", "", None],
        "gsi2_sk": ["y", None],
        "payload": [*TEXTS * 2, "z" * 500_000, incompressible_payload],
    }
    return rng.rows(200, "request_id", pools, repeats=20)


def _generate_file_entries(
    rng: _RandomRowGenerator, snapshot_ids: list[int]
) -> list[dict]:
    pools = {
        "entry_kind": ["ADDED", "ADDED", "REMOVED", "REMOVED", "LISTED", "added"],
        "file_path": [f"data/{i}" for i in range(150)],
        "partition_day": [date(2025, 6, 1), date(2025, 6, 2), None],
        "size_bytes": [0, -1, 5, 256 * MIB - 1, 256 * MIB, 3000 * MIB, None],
        "modified_at": [*TIMES[-5:], None],
        "snapshot_id": [*snapshot_ids, None],
    }
    return rng.rows(900, "entry_id", pools)
