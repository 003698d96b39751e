"""Small input tables that tests build, written as Parquet under the real table names."""

from __future__ import annotations

import os

SCHEMAS = {
    "page_log": "log_file string, line string",
    "songs": (
        "track_id string, title string, song_id string, release string, artist_id string, artist_mbid string, "
        "artist_name string, duration double, artist_familiarity double, artist_hotness double, year int"
    ),
    "track_sales": "track_id string, sale_date date, sales_count bigint",
    "members": "user_id bigint, credential string, user_name string",
    "friend_links": "src bigint, dst bigint",
    "photos": "user_id bigint, photo_time string, url string",
    "follow_events": "seq bigint, ts timestamp, src bigint, dst bigint, op string",
    "photo_events": "seq bigint, ts timestamp, user_id bigint, photo_time string, url string",
    "text_lines": "line_id bigint, line string",
    "typed_phrases": "request_id bigint, typed string",
    "wiki_articles": "doc_id bigint, title string, revised_at timestamp, body string",
    "server_metrics": "metric string, fleet string, instance_id string, ts timestamp, value double",
    "kv_ops": "seq bigint, ts timestamp, k string, op string, v string",
    "detail_records": "record_key bigint, detail string",
    "api_requests": (
        "request_id bigint, ts timestamp, client_ip string, route string, user_id bigint, credential string, "
        "item_key bigint, range_end bigint"
    ),
}


def write_tables(spark, folder: str, **rows) -> str:
    """Write each named list of tuples as ``<folder>/<name>.parquet`` and return the folder."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
