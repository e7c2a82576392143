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
flagged AS (
    SELECT *,
           row_number() OVER (PARTITION BY trade_date, trader_id ORDER BY "timestamp", trade_id)
         - row_number() OVER (PARTITION BY trade_date, trader_id, cnt > 10 ORDER BY "timestamp", trade_id) AS grp
    FROM rolling
)

SELECT trade_date, trader_id,
       min("timestamp") AS burst_start,
       first(trade_id ORDER BY "timestamp", trade_id) AS first_trade_id,
       max("timestamp") AS burst_end,
       first(trade_id ORDER BY "timestamp" DESC, trade_id DESC) AS last_trade_id,
       count(*) AS trade_count,
       max(cnt) AS peak_count
FROM flagged
WHERE cnt > 10
GROUP BY trade_date, trader_id, grp
