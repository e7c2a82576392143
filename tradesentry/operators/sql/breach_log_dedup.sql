SELECT breach_id, trade_id, symbol, trader_id, breach_type, breach_value, threshold, flagged_at
FROM breach_log
QUALIFY row_number() OVER (PARTITION BY trade_id, symbol, trader_id, breach_type, breach_value, threshold
                           ORDER BY flagged_at, breach_id) = 1
