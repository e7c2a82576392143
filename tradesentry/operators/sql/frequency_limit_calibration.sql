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
rolling AS (
    SELECT a.trade_id, a.trade_date, a.trader_id, a.symbol, a."timestamp", count(*) AS cnt
    FROM valid a
    JOIN valid b
      ON a.trade_date = b.trade_date AND a.trader_id = b.trader_id
     AND b."timestamp" <= a."timestamp" AND b."timestamp" > a."timestamp" - INTERVAL 60 MINUTE
    GROUP BY a.trade_id, a.trade_date, a.trader_id, a.symbol, a."timestamp"
),
peaks AS (
    SELECT trade_date, trader_id, count(*) OVER (PARTITION BY trade_date, trader_id) AS day_trades,
           cnt AS peak_count, "timestamp" AS peak_time, trade_id AS peak_trade_id, symbol AS peak_symbol
    FROM rolling
    QUALIFY row_number() OVER (PARTITION BY trade_date, trader_id
                               ORDER BY cnt DESC, "timestamp" ASC, trade_id DESC) = 1
)

, sized AS (SELECT count(*) AS n, CAST(floor(0.01 * count(*)) AS BIGINT) AS allowed FROM peaks),
chosen AS (
    SELECT coalesce((SELECT peak_count FROM peaks ORDER BY peak_count DESC
                     LIMIT 1 OFFSET (SELECT allowed FROM sized)), 0) AS lim
)
SELECT CAST(c.lim AS BIGINT) AS "limit",
       (SELECT count(*) FROM peaks WHERE peak_count > c.lim) AS breaches,
       (SELECT n FROM sized) AS trader_days
FROM chosen c
