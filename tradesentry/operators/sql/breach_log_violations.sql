SELECT breach_id, trade_id, symbol, trader_id, breach_type, 'null_field' AS reason FROM breach_log
WHERE symbol IS NULL OR trader_id IS NULL OR breach_type IS NULL
UNION ALL
SELECT breach_id, trade_id, symbol, trader_id, breach_type, 'too_long' FROM breach_log
WHERE length(trade_id) > 20 OR length(symbol) > 20 OR length(trader_id) > 20 OR length(breach_type) > 30
UNION ALL
SELECT breach_id, trade_id, symbol, trader_id, breach_type, 'unknown_type' FROM breach_log
WHERE breach_type NOT IN ('position_limit', 'exposure_cap', 'trade_frequency')
