"""DuckDB reference queries for the store jobs, excluding results that depend on gzip sizes."""

from millrace.plans.changes.sql import (
    CONTENT_COLUMNS_SQL,
    null_safe_equal_sql,
    deduplicate_by_key_sql,
    changes_since_tag_sql,
)
from millrace.plans.portfolio.sql import CURRENT_ROWS, KEY

STORE_CUSTOMER_DOCUMENTS_SQL = f"""
SELECT customer_id AS pk, 'PORTFOLIO' AS sk, count(*) AS product_count,
       list(struct_pack(material_code, vendor_id, price, currency)
            ORDER BY material_code, vendor_id) AS products
FROM {CURRENT_ROWS} WHERE is_eligible AND customer_id <> '' GROUP BY customer_id
"""

STORE_ITEM_SIZING_SQL = """
SELECT DISTINCT request_id, pk, sk, strlen(payload) AS payload_bytes
FROM store_requests WHERE request_kind = 'put'
"""

CHANGES_TO_STORE_SYNC_SQL = f"""
{changes_since_tag_sql("store")},
old_items AS {deduplicate_by_key_sql("earlier")}, new_items AS {deduplicate_by_key_sql("latest")},
requests AS (
    SELECT 'put' AS request_kind, *
    FROM new_items ANTI JOIN old_items ON {null_safe_equal_sql("new_items", "old_items", CONTENT_COLUMNS_SQL)}
    UNION ALL BY NAME
    SELECT 'delete' AS request_kind, {KEY} FROM old_items ANTI JOIN new_items USING ({KEY})
)
FROM requests WHERE '' NOT IN ({KEY})
"""

STORE_TYPED_HISTORY_SQL = """
SELECT DISTINCT * EXCLUDE (received_at) FROM portfolio_feed
WHERE customer_id <> ''
  AND strlen(concat(customer_id, material_code, vendor_id, eligibility_reason, currency)) <= 389120
"""
