SELECT breach_id, trade_id, symbol, trader_id, breach_type, flagged_at
FROM breach_log b
WHERE trade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trades t WHERE t.trade_id = b.trade_id)
