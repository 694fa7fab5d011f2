-- replaces: normalize_order_lines with merged_order_lines
-- uses: metric_control_totals, fact_order_line, dim_date
SELECT metric_name AS output_name, row_count, control_total FROM metric_control_totals
UNION ALL SELECT 'fact_order_line', count(*), coalesce(sum(revenue_usd::DECIMAL(28, 4)), 0)::DOUBLE FROM fact_order_line
UNION ALL SELECT 'dim_date', count(*), coalesce(sum(day), 0)::DOUBLE FROM dim_date
