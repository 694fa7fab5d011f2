-- uses: flag_order_faults
SELECT order_date, count(*) AS line_count, count(fault_reason) AS faulty_lines,
       faulty_lines / line_count AS reject_rate, 10 * faulty_lines > line_count AS alert,
       first(fault_reason ORDER BY hits DESC, fault_reason) AS top_reason
FROM (SELECT *, count(fault_reason) OVER (PARTITION BY order_date, fault_reason) AS hits FROM flag_order_faults)
GROUP BY order_date
