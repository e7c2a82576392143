SELECT trade_id, symbol, trader_id, breach_type, breach_value, threshold, count(*) AS copies,
       min(breach_id) AS first_breach_id, min(flagged_at) AS first_flagged_at, max(flagged_at) AS last_flagged_at
FROM breach_log
GROUP BY trade_id, symbol, trader_id, breach_type, breach_value, threshold
HAVING count(*) >= 2
