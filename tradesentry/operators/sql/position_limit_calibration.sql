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
positions AS (
    SELECT trade_date, trader_id, symbol,
           CAST(sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) AS BIGINT) AS net_position,
           (list(trade_id ORDER BY "timestamp" DESC, trade_id DESC))[1] AS latest_trade_id
    FROM valid
    GROUP BY trade_date, trader_id, symbol
)
, sized AS (SELECT count(*) AS n, CAST(floor(0.01 * count(*)) AS BIGINT) AS allowed FROM positions),
chosen AS (
    SELECT coalesce((SELECT abs(net_position) FROM positions ORDER BY abs(net_position) DESC
                     LIMIT 1 OFFSET (SELECT allowed FROM sized)), 0) AS lim
)
SELECT CAST(c.lim AS BIGINT) AS "limit",
       (SELECT count(*) FROM positions WHERE abs(net_position) > c.lim) AS breaches,
       (SELECT n FROM sized) AS groups
FROM chosen c
