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
),
breaches AS (
    SELECT trade_date, latest_trade_id AS trade_id, symbol, trader_id, 'position_limit' AS breach_type,
           CAST(abs(net_position) AS DECIMAL(16,2)) AS breach_value, CAST(5000 AS DECIMAL(16,2)) AS threshold
    FROM positions WHERE abs(net_position) > 5000
    UNION ALL
    SELECT trade_date, trade_id, symbol, trader_id, 'exposure_cap', trade_value, CAST(5000000 AS DECIMAL(16,2))
    FROM valid WHERE trade_value > 5000000
    UNION ALL
    SELECT trade_date, peak_trade_id, peak_symbol, trader_id, 'trade_frequency',
           CAST(peak_count AS DECIMAL(16,2)), CAST(10 AS DECIMAL(16,2))
    FROM peaks WHERE peak_count > 10
)
SELECT * FROM breaches
