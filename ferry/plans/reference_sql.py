"""Reference SQL (DuckDB dialect) by query name, for queries whose result
plain SQL states exactly, over the input tables registered as views under
their names.  The statements live beside each query's code."""

from __future__ import annotations

from ferry.plans import changelog, topics

REFERENCE_SQL: dict[str, str] = {
    "cdc_current_rows": changelog.CDC_CURRENT_ROWS_SQL,
    "cdc_rows_as_of": changelog.CDC_ROWS_AS_OF_SQL,
    "cdc_row_history": changelog.CDC_ROW_HISTORY_SQL,
    "cdc_ip_totals": changelog.CDC_IP_TOTALS_SQL,
    "cdc_ip_upserts": changelog.CDC_IP_UPSERTS_SQL,
    "cdc_op_counts_hourly": changelog.CDC_OP_COUNTS_HOURLY_SQL,
    "cdc_deleted_ids": changelog.CDC_DELETED_IDS_SQL,
    "cdc_busy_rows": changelog.CDC_BUSY_ROWS_SQL,
    "record_dedup": topics.RECORD_DEDUP_SQL,
    "start_earliest": topics.START_EARLIEST_SQL,
    "partition_offset_ranges": topics.PARTITION_OFFSET_RANGES_SQL,
    "hourly_topic_volume": topics.HOURLY_TOPIC_VOLUME_SQL,
    "topic_volume_cube": topics.TOPIC_VOLUME_CUBE_SQL,
    "offsets_for_timestamp": topics.OFFSETS_FOR_TIMESTAMP_SQL,
    "start_from_timestamp": topics.START_FROM_TIMESTAMP_SQL,
    "resolved_start_offsets": topics.RESOLVED_START_OFFSETS_SQL,
    "consumer_lag": topics.CONSUMER_LAG_SQL,
    "late_record_report": topics.LATE_RECORD_REPORT_SQL,
    "hot_key_share": topics.HOT_KEY_SHARE_SQL,
}
