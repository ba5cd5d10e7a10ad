"""DuckDB reference queries that define the expected results of the portfolio jobs."""

KEY = "customer_id, material_code, vendor_id"
KEY_NOT_NULL = (
    "customer_id IS NOT NULL AND material_code IS NOT NULL AND vendor_id IS NOT NULL"
)
KNOWN_CURRENCY = "currency IN ('USD', 'EUR', 'COP', 'MXN')"
QUALIFY_LATEST_PER_KEY = f"""QUALIFY row_number() OVER (
    PARTITION BY {KEY} ORDER BY last_updated DESC NULLS LAST, update_id DESC) = 1"""
CURRENT_ROWS = (
    f"(SELECT * FROM portfolio_feed WHERE {KEY_NOT_NULL} {QUALIFY_LATEST_PER_KEY})"
)
CURRENT_CUSTOMERS = """(
    SELECT * FROM customer_master WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY extracted_at DESC, record_id DESC) = 1
)"""

_NET_PRICE = """round(price::DECIMAL(24,2) * (1 - discount_percentage * 0.01)
                      * (1 + tax_rate * 0.01), 2)::DECIMAL(14,2)"""
_ENRICHED_ROWS = f"""(
    SELECT f.*, segment, category FROM {CURRENT_ROWS} f
    LEFT JOIN {CURRENT_CUSTOMERS} USING (customer_id) LEFT JOIN material_catalog USING (material_code)
)"""
_BEST_MATCHING_RULE = """
    SELECT r.rule_id FROM rules r
    WHERE coalesce(valid_from <= '2025-07-01', true) AND coalesce(valid_to > '2025-07-01', true)
      AND (r.segment IS NULL OR r.segment = o.segment)
      AND (r.category IS NULL OR r.category = o.category)
      AND (r.vendor_id IS NULL OR r.vendor_id = o.vendor_id)
    ORDER BY priority DESC, r.rule_id LIMIT 1
"""

PORTFOLIO_ELIGIBILITY_BUILD_SQL = f"""
WITH rules AS (SELECT * FROM commercial_rules WHERE rule_kind = 'eligibility'),
offers AS (
    SELECT * FROM vendor_products JOIN material_catalog USING (material_code)
    WHERE vendor_id IS NOT NULL
    QUALIFY offer_id = max(offer_id) OVER (PARTITION BY sales_org, material_code, vendor_id)
),
pairs AS (SELECT customer_id, segment, offers.* FROM {CURRENT_CUSTOMERS} JOIN offers USING (sales_org)),
decided AS (SELECT *, ({_BEST_MATCHING_RULE}) AS rule_id FROM pairs o)
SELECT customer_id, material_code, d.vendor_id, rule_id,
       coalesce(is_eligible, false) AS is_eligible,
       if(rule_id IS NULL, 'no rule', reason) AS eligibility_reason, list_price AS price, currency
FROM decided d LEFT JOIN rules USING (rule_id)
"""

PORTFOLIO_COMMERCIAL_ENRICHMENT_SQL = f"""
WITH rules AS (
    SELECT * FROM commercial_rules WHERE rule_kind = 'pricing' AND discount_percentage IS NOT NULL
),
decided AS (SELECT *, ({_BEST_MATCHING_RULE}) AS rule_id FROM {_ENRICHED_ROWS} o),
discounted AS (
    SELECT customer_id, material_code, d.vendor_id, price, currency, rule_id,
           coalesce(r.discount_percentage, d.discount_percentage) AS discount_percentage, tax_rate
    FROM decided d LEFT JOIN rules r USING (rule_id)
)
SELECT *, {_NET_PRICE} AS net_price FROM discounted
"""

LOOKUP_ENRICH_SQL = f"""
SELECT update_id, customer_id, material_code, segment AS customer_segment, country_name AS country,
       category AS material_category, is_active AS material_active
FROM portfolio_feed LEFT JOIN {CURRENT_CUSTOMERS} USING (customer_id)
LEFT JOIN countries USING (country_code) LEFT JOIN material_catalog USING (material_code)
"""

APPEND_DELIVERIES_SQL = """
WITH feed AS (
    SELECT update_id, CASE WHEN received_at < '2025-06-01' THEN 1
                           WHEN received_at < '2025-06-15' THEN 2 ELSE 3 END AS n
    FROM portfolio_feed
)
SELECT delivery_no, count(*) FILTER (n = delivery_no) AS rows_extracted,
       rows_extracted AS rows_loaded, count(n) AS table_rows,
       count(DISTINCT update_id) AS table_updates
FROM (VALUES (1), (2), (3)) d(delivery_no) LEFT JOIN feed ON n <= delivery_no GROUP BY delivery_no
"""

OVERWRITE_DAY_PARTITIONS_SQL = """
SELECT *, last_updated::DATE AS update_day FROM portfolio_feed
QUALIFY received_at >= '2025-06-15'
     OR max(received_at) OVER (PARTITION BY update_day) < '2025-06-15'
"""

MERGE_UPSERT_SQL = f"""
WITH keyed AS (SELECT * FROM portfolio_feed WHERE {KEY_NOT_NULL}),
target AS (SELECT * EXCLUDE (received_at) FROM keyed
           WHERE received_at < '2025-06-15' {QUALIFY_LATEST_PER_KEY}),
batch AS (SELECT * EXCLUDE (received_at) FROM keyed
           WHERE received_at >= '2025-06-15' {QUALIFY_LATEST_PER_KEY})
SELECT *, 'kept' AS merge_result FROM target ANTI JOIN batch USING ({KEY})
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN target USING ({KEY})
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN target USING ({KEY})
"""

PORTFOLIO_VALIDATED_PUBLISH_SQL = f"""
SELECT * EXCLUDE (received_at), last_updated::DATE AS update_day FROM portfolio_feed
WHERE regexp_full_match(customer_id, 'CUST-[0-9]{{5,10}}')
  AND regexp_full_match(material_code, 'MAT-[0-9]{{5}}')
  AND regexp_full_match(vendor_id, 'VEND-[0-9]{{3}}')
  AND {KNOWN_CURRENCY} AND price BETWEEN 0 AND 9999999.99
  AND discount_percentage BETWEEN 0 AND 100 AND tax_rate BETWEEN 0 AND 100
  AND last_updated IS NOT NULL AND coalesce(length(eligibility_reason), 0) <= 500
  AND ((is_eligible AND price > 0) OR (NOT is_eligible AND eligibility_reason <> ''))
{QUALIFY_LATEST_PER_KEY}
"""

DAILY_FILE_EXPORT_SQL = """
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM (
    SELECT received_at::DATE AS received_day, count(*) AS row_count,
           count(*) FILTER (eligibility_reason IS NULL) AS null_reasons,
           count(*) FILTER (eligibility_reason = '') AS empty_reasons,
           coalesce(sum(length(eligibility_reason)), 0)::BIGINT AS reason_chars,
           sum(price)::DECIMAL(20,2) AS price_total, max(last_updated) AS newest_update,
           max(received_at) AS last_received
    FROM portfolio_feed GROUP BY ALL
)
"""

RETENTION_TIERS_SQL = """
SELECT CASE WHEN last_updated < '2023-07-01' THEN 'purged'
            WHEN last_updated < '2024-07-01' THEN 'archive' ELSE 'active' END AS tier,
       last_updated::DATE AS update_day, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count
FROM portfolio_feed GROUP BY ALL
"""

LATEST_ROW_PER_KEY_SQL = f"SELECT * FROM portfolio_feed {QUALIFY_LATEST_PER_KEY}"

FILTER_BY_SPEC_SQL = """
SELECT * FROM portfolio_feed
WHERE currency IN ('USD', 'EUR', 'COP') AND vendor_id NOT IN ('VEND-003', 'VEND-010')
  AND is_eligible AND tax_rate <> 0 AND price > 0 AND discount_percentage <= 10
  AND last_updated >= '2024-07-01' AND received_at < '2025-06-30'
  AND eligibility_reason IS NULL AND customer_id IS NOT NULL
"""

# A fixed offset is safe because Bogota has been on UTC-5 year-round since 1993.
LOCAL_AUDIT_TIMES_SQL = """
SELECT update_id, date_trunc('second', received_at) - INTERVAL 5 HOURS AS received_local,
       date_trunc('second', last_updated) - INTERVAL 5 HOURS AS updated_local,
       received_local::DATE AS local_day, TIMESTAMP '2025-06-30 19:00:00' AS ingestion_ts
FROM portfolio_feed
"""

BEST_NET_PRICE_SQL = f"""
WITH quotes AS (
    SELECT *, {_NET_PRICE} AS net_price FROM {CURRENT_ROWS}
    WHERE is_eligible AND price > 0 AND currency IS NOT NULL
      AND discount_percentage BETWEEN 0 AND 100 AND tax_rate BETWEEN 0 AND 100
)
SELECT customer_id, material_code, currency, vendor_id, net_price,
       count(*) OVER (PARTITION BY customer_id, material_code, currency) AS vendor_count,
       lead(net_price) OVER cheapest AS next_price
FROM quotes
WINDOW cheapest AS (PARTITION BY customer_id, material_code, currency ORDER BY net_price, vendor_id)
QUALIFY row_number() OVER cheapest = 1
"""

PRICE_CHANGE_AUDIT_SQL = f"""
SELECT update_id, {KEY}, last_updated, price, lag(price) OVER history AS previous_price,
       CASE WHEN currency IS NOT DISTINCT FROM lag(currency) OVER history
            THEN price - previous_price END::DECIMAL(11,2) AS price_change,
       received_at > min(received_at) OVER (
           history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS arrived_late
FROM (SELECT DISTINCT * FROM portfolio_feed WHERE {KEY_NOT_NULL} AND last_updated IS NOT NULL)
WINDOW history AS (PARTITION BY {KEY} ORDER BY last_updated, update_id)
QUALIFY row_number() OVER history > 1
    AND price IS NOT NULL AND price IS DISTINCT FROM previous_price
"""

PORTFOLIO_DASHBOARD_TOTALS_SQL = f"""
SELECT ['segment_category', 'segment', 'category', 'total'][grouping(segment, category) + 1]
           AS grain,
       segment, category, count(*) AS offers, count(*) FILTER (is_eligible) AS eligible_offers,
       eligible_offers / offers AS eligible_share, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT vendor_id) AS vendor_count
FROM {_ENRICHED_ROWS} GROUP BY CUBE (segment, category) HAVING offers > 0
"""

CATALOG_INCREMENTAL_MERGE_SQL = f"""
SELECT * EXCLUDE (received_at), if(received_at < '2025-06-30', 1, 2) AS delivery_no,
       last_updated::DATE AS update_day
FROM {CURRENT_ROWS}
"""
