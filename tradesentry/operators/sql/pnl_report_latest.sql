SELECT * FROM pnl_report
WHERE report_date IS NOT NULL AND trader_id IS NOT NULL AND symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_date, trader_id, symbol
                           ORDER BY generated_at DESC, report_id DESC) = 1
