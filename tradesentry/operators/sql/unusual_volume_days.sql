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
volumes AS (
    SELECT symbol, trade_date, CAST(sum(abs(CAST(quantity AS BIGINT))) AS BIGINT) AS volume,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no
    FROM valid GROUP BY symbol, trade_date
),
shares AS (
    SELECT symbol, trade_date, trader_id, CAST(sum(abs(CAST(quantity AS BIGINT))) AS BIGINT) AS share,
    FROM valid GROUP BY symbol, trade_date, trader_id
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY share DESC, trader_id) = 1
),
medians AS (
    SELECT d.symbol, d.trade_date, d.day_no, d.volume, median(e.volume) AS median_volume
    FROM volumes d JOIN volumes e ON e.symbol = d.symbol AND e.day_no BETWEEN d.day_no - 20 AND d.day_no - 1
    GROUP BY ALL HAVING count(*) = 20
),
spreads AS (
    SELECT d.symbol, d.trade_date, d.volume, d.median_volume, median(abs(e.volume - d.median_volume)) AS spread
    FROM medians d JOIN volumes e ON e.symbol = d.symbol AND e.day_no BETWEEN d.day_no - 20 AND d.day_no - 1
    GROUP BY ALL
)
SELECT trade_date, symbol, volume, median_volume, spread, trader_id AS top_trader_id, share AS top_trader_volume
FROM spreads JOIN shares USING (symbol, trade_date)
WHERE volume > median_volume + 10 * spread
