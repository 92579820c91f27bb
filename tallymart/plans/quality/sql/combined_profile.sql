SELECT source_profile.*, min_value, max_value, total::DOUBLE / value_count AS avg_value,
    earliest_date, latest_date
FROM source_profile
LEFT JOIN numeric_stats USING (column_name)
LEFT JOIN date_ranges USING (column_name)
