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
)

, at_time AS (
    SELECT trade_date, trader_id, symbol, "timestamp",
           sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) AS q
    FROM valid GROUP BY ALL
),
running AS (
    SELECT *, sum(q) OVER (PARTITION BY trade_date, trader_id, symbol ORDER BY "timestamp") AS pos
    FROM at_time
),
peaks AS (
    SELECT trade_date, trader_id, symbol, pos AS peak_position, "timestamp" AS peak_time
    FROM running
    QUALIFY row_number() OVER (PARTITION BY trade_date, trader_id, symbol ORDER BY abs(pos) DESC, "timestamp") = 1
)
SELECT p.trade_date, p.trader_id, p.symbol, CAST(p.peak_position AS BIGINT) AS peak_position, p.peak_time,
       CAST(c.close_position AS BIGINT) AS close_position, c.trade_count
FROM peaks p
JOIN (SELECT trade_date, trader_id, symbol, sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) AS close_position,
             count(*) AS trade_count
      FROM valid GROUP BY ALL) c
  USING (trade_date, trader_id, symbol)
