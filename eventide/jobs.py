"""Catalogue of the batch jobs, by name, for the command-line runner."""

from __future__ import annotations

from eventide.plans import (alarms, clicks, custom, episodes, events, kafka, marks, payments, sales,
                            sensor_lateness, sensors, visits)

BATCH_JOBS = {
    "category_running_sum": sales.category_running_sum_job,
    "category_totals_snapshot": sales.category_totals_snapshot_job,
    "category_running_grand_total": sales.category_running_grand_total_job,
    "category_final_totals": sales.category_final_totals_job,
    "payment_channel_keys": payments.payment_channel_keys_job,
    "payment_amount_sliding_avg": payments.payment_amount_sliding_avg_job,
    "hot_items": clicks.hot_items_job,
    "hot_categories": clicks.hot_categories_job,
    "item_window_counts": clicks.item_window_counts_job,
    "hot_items_report": clicks.hot_items_report_job,
    "hot_items_approx": clicks.hot_items_approx_job,
    "json_event_parse": events.json_event_parse_job,
    "json_event_quarantine": events.json_event_quarantine_job,
    "json_event_windows": events.json_event_windows_job,
    "json_event_late_lines": events.json_event_late_lines_job,
    "watermark_audit": events.watermark_audit_job,
    "kafka_people_decode": kafka.kafka_people_decode_job,
    "kafka_people_quarantine": kafka.kafka_people_quarantine_job,
    "kafka_name_char_count": kafka.kafka_name_char_count_job,
    "kafka_word_count": kafka.kafka_word_count_job,
    "kafka_line_decode": kafka.kafka_line_decode_job,
    "kafka_temperature_sink": kafka.kafka_temperature_sink_job,
    "marks_window_join": marks.marks_window_join_job,
    "marks_window_join_on_time": marks.marks_window_join_on_time_job,
    "marks_connect_swap": marks.marks_connect_swap_job,
    "marks_latest_enrich": marks.marks_latest_enrich_job,
    "marks_union": marks.marks_union_job,
    "broadcast_connect": marks.broadcast_connect_job,
    "sensor_ingest": sensors.sensor_ingest_job,
    "sensor_ingest_quarantine": sensors.sensor_ingest_quarantine_job,
    "sensor_jump_alerts": sensors.sensor_jump_alerts_job,
    "sensor_jump_alerts_seeded": sensors.sensor_jump_alerts_seeded_job,
    "freezing_alarms": sensors.freezing_alarms_job,
    "temperature_split": sensors.temperature_split_job,
    "sensor_warning_merge": sensors.sensor_warning_merge_job,
    "sensor_running_reduce": sensors.sensor_running_reduce_job,
    "sensor_count_window_max": sensors.sensor_count_window_max_job,
    "sensor_window_min": sensors.sensor_window_min_job,
    "sensor_labelled_lines": sensors.sensor_labelled_lines_job,
    "sensor_table_windows": sensors.sensor_table_windows_job,
    "sensor_sql_windows": sensors.sensor_sql_windows_job,
    "sensor_view_filter": sensors.sensor_view_filter_job,
    "arrival_tumbling_min_last": sensors.arrival_tumbling_min_last_job,
    "arrival_sliding_min_last": sensors.arrival_sliding_min_last_job,
    "arrival_tumbling_argmin": sensors.arrival_tumbling_argmin_job,
    "sensor_window_emissions": sensor_lateness.sensor_window_emissions_job,
    "sensor_late_rows": sensor_lateness.sensor_late_rows_job,
    "sensor_window_latest": sensor_lateness.sensor_window_latest_job,
    "sensor_sliding_collect": sensor_lateness.sensor_sliding_collect_job,
    "sensor_sliding_late_rows": sensor_lateness.sensor_sliding_late_rows_job,
    "sensor_rising_alerts": alarms.sensor_rising_alerts_job,
    "keyed_process": alarms.keyed_process_job,
    "udf_scalar": custom.udf_scalar_job,
    "udtf_flat_map": custom.udtf_flat_map_job,
    "partition_function": custom.partition_function_job,
    "udaf_mergeable": custom.udaf_mergeable_job,
    "ordered_fold": custom.ordered_fold_job,
    "window_apply": custom.window_apply_job,
    "custom_source": custom.custom_source_job,
    "custom_sink": custom.custom_sink_job,
    "user_sessions": visits.user_sessions_job,
    "item_conversion": visits.item_conversion_job,
    "hourly_visitors": visits.hourly_visitors_job,
    "payment_success_rates": payments.payment_success_rates_job,
    "marks_window_pair_counts": marks.marks_window_pair_counts_job,
    "freezing_episodes": episodes.freezing_episodes_job,
    "sensor_silence_alarms": episodes.sensor_silence_alarms_job,
    "payment_timeouts": payments.payment_timeouts_job,
    "visitor_retention": visits.visitor_retention_job,
    "watermark_delay_costs": sensor_lateness.watermark_delay_costs_job,
    "sensor_regular_series": episodes.sensor_regular_series_job,
}
