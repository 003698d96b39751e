"""DuckDB statements that state what the keyed lookups and access profiles return."""

KEY_DETAIL_LOOKUP_SQL = r"""
SELECT r.request_id, r.item_key, d.detail
FROM api_requests r LEFT JOIN detail_records d ON d.record_key = r.item_key
WHERE r.route = '/detail'
"""

KEY_RANGE_LOOKUP_SQL = r"""
SELECT r.request_id, d.record_key, d.detail
FROM api_requests r JOIN detail_records d ON d.record_key BETWEEN r.item_key AND r.range_end
WHERE r.route = '/range'
"""

KEY_NEIGHBOUR_FETCH_SQL = r"""
SELECT r.request_id, d.record_key, d.detail
FROM api_requests r JOIN detail_records d ON d.record_key BETWEEN r.item_key - 32 AND r.item_key + 32
WHERE r.route = '/detail' AND r.item_key IS NOT NULL
"""

DETAIL_RECORDS_KEY_LAYOUT_SQL = "SELECT record_key, detail FROM detail_records\n"

ACCESS_HOT_KEYS_SQL = r"""
SELECT item_key, count(*) AS requests, count(DISTINCT client_ip) AS clients,
       row_number() OVER (ORDER BY count(*) DESC, item_key) AS rank
FROM api_requests WHERE route = '/detail' AND item_key IS NOT NULL GROUP BY item_key
"""

ACCESS_STRIDES_SQL = r"""
WITH steps AS (
    SELECT client_ip, item_key - lag(item_key) OVER (PARTITION BY client_ip ORDER BY ts, request_id) AS stride
    FROM api_requests WHERE route = '/detail' AND item_key IS NOT NULL
)
SELECT stride, count(*) AS occurrences, count(DISTINCT client_ip) AS clients
FROM steps WHERE stride IS NOT NULL GROUP BY stride
"""

REQUEST_RATE_BY_ROUTE_SQL = r"""
SELECT route, date_trunc('minute', ts) AS minute_start, count(*) AS requests FROM api_requests GROUP BY ALL
"""
