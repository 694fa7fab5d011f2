-- uses: feed_counts, model_key_counts, metric_control_totals, quality_findings
SELECT 'clean' AS layer, 'clean_' || feed AS output_name, clean_rows AS row_count FROM feed_counts
UNION ALL SELECT 'model', table_name, row_count FROM model_key_counts
UNION ALL SELECT 'metric', metric_name, row_count FROM metric_control_totals
UNION ALL SELECT 'quality', 'quality_findings', count(*) FROM quality_findings
