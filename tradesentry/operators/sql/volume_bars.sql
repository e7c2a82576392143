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
numbered AS (
    SELECT symbol, price, "timestamp" AS t, abs(CAST(quantity AS BIGINT)) AS n,
           CAST(sum(abs(CAST(quantity AS BIGINT))) OVER (PARTITION BY symbol ORDER BY "timestamp", trade_id) AS BIGINT) AS stop
    FROM valid WHERE quantity <> 0
),
pieces AS (
    SELECT symbol, price, t, bar, greatest(stop - n, bar * 10000) AS low, least(stop, (bar + 1) * 10000) AS high
    FROM (SELECT *, unnest(range((stop - n) // 10000, (stop - 1) // 10000 + 1)) AS bar FROM numbered)
)
SELECT symbol, bar + 1 AS bar_no, arg_min(t, low) AS start_time, arg_max(t, low) AS end_time,
       arg_min(price, low) AS open_price, max(price) AS high_price, min(price) AS low_price,
       arg_max(price, low) AS close_price, CAST(sum(high - low) AS BIGINT) AS quantity,
       CAST(sum(price * (high - low)) AS DECIMAL(28,2)) AS traded_value, count(*) AS trade_count
FROM pieces GROUP BY symbol, bar
