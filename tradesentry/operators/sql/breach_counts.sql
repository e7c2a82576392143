WITH dist AS (
    SELECT DISTINCT trade_id, symbol, trader_id, trade_type, quantity, price, trade_value, "timestamp", created_at
    FROM trades
),
valid AS (
    SELECT CAST(d."timestamp" AS DATE) AS trade_date, d.*
    FROM dist d
    WHERE d.trade_id IS NOT NULL AND d.symbol IS NOT NULL AND d.trader_id IS NOT NULL
      AND d.trade_type IS NOT NULL AND d.quantity IS NOT NULL AND d.price IS NOT NULL
      AND d.trade_value IS NOT NULL AND d."timestamp" IS NOT NULL
      AND d.trade_type IN ('BUY', 'SELL')
      AND length(d.trade_id) <= 20 AND length(d.symbol) <= 20 AND length(d.trader_id) <= 20
      AND (SELECT count(*) FROM dist x WHERE x.trade_id = d.trade_id) = 1
),
pnl AS (
    SELECT trade_date, trader_id, symbol,
           CAST(coalesce(sum(trade_value) FILTER (WHERE trade_type = 'BUY'), 0) AS DECIMAL(16,2)) AS total_bought,
           CAST(coalesce(sum(trade_value) FILTER (WHERE trade_type = 'SELL'), 0) AS DECIMAL(16,2)) AS total_sold,
           count(*) AS trade_count
    FROM valid
    GROUP BY trade_date, trader_id, symbol
),
log_day AS (
    SELECT b.*, v.trade_date
    FROM breach_log b LEFT JOIN valid v ON b.trade_id = v.trade_id
),
counts AS (
    SELECT trade_date, trader_id, symbol, count(*) AS breach_count
    FROM log_day WHERE trade_date IS NOT NULL
    GROUP BY trade_date, trader_id, symbol
),
report AS (
    SELECT p.trade_date AS report_date, p.trader_id, p.symbol, p.total_bought, p.total_sold,
           CAST(p.total_sold - p.total_bought AS DECIMAL(16,2)) AS net_pnl, p.trade_count,
           coalesce(c.breach_count, 0) AS breach_count
    FROM pnl p LEFT JOIN counts c
      ON p.trade_date = c.trade_date AND p.trader_id = c.trader_id AND p.symbol = c.symbol
)
SELECT * FROM counts
