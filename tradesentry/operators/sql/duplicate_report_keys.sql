SELECT report_date, trader_id, symbol, count(*) AS row_count, list_sort(list(report_id)) AS report_ids,
       min(generated_at) AS first_generated, max(generated_at) AS last_generated
FROM pnl_report
WHERE report_date IS NOT NULL AND trader_id IS NOT NULL AND symbol IS NOT NULL
GROUP BY report_date, trader_id, symbol
HAVING count(*) >= 2
