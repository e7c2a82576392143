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
shares AS (
    SELECT trader_id, symbol, trade_date, price, abs(signed) AS n, signed > 0 AS bought,
           sum(abs(signed)) OVER (PARTITION BY trader_id, symbol, signed > 0 ORDER BY "timestamp", trade_id) AS stop
    FROM (SELECT *, CAST(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END AS BIGINT) AS signed FROM valid)
    WHERE signed <> 0
),
pairs AS (
    SELECT b.trader_id, b.symbol, greatest(b.trade_date, s.trade_date) AS trade_date, s.price - b.price AS gain,
           CAST(least(b.stop, s.stop) - greatest(b.stop - b.n, s.stop - s.n) AS BIGINT) AS n
    FROM shares b JOIN shares s
      ON b.bought AND NOT s.bought AND b.trader_id = s.trader_id AND b.symbol = s.symbol
     AND b.stop - b.n < s.stop AND s.stop - s.n < b.stop
),
closed AS (
    SELECT trader_id, symbol, trade_date, CAST(sum(n) AS BIGINT) AS n, sum(gain * n) AS gain
    FROM pairs GROUP BY ALL
),
days AS (
    SELECT trade_date, trader_id, symbol,
           sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) AS net,
           sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END * price) AS spent
    FROM valid GROUP BY ALL
),
realised AS (
    SELECT d.trade_date, d.trader_id, d.symbol, coalesce(c.n, 0) AS closed_quantity,
           CAST(coalesce(c.gain, 0) AS DECIMAL(28,2)) AS realised_pnl,
           CAST(sum(d.net) OVER w AS BIGINT) AS open_quantity,
           CAST(sum(d.spent) OVER w + sum(coalesce(c.gain, 0)) OVER w AS DECIMAL(28,2)) AS open_cost
    FROM days d LEFT JOIN closed c USING (trade_date, trader_id, symbol)
    WINDOW w AS (PARTITION BY d.trader_id, d.symbol ORDER BY d.trade_date)
),
calendar AS (SELECT DISTINCT trade_date AS day FROM valid),
traders AS (SELECT trader_id, min(trade_date) AS first_day FROM valid GROUP BY ALL),
marks AS (
    SELECT c.day, v.symbol, (list(v.price ORDER BY v."timestamp" DESC, v.trade_id DESC))[1] AS mark
    FROM calendar c JOIN valid v ON v.trade_date <= c.day GROUP BY ALL
),
books AS (
    SELECT c.day, v.trader_id, v.symbol,
           sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) AS held,
           sum(CASE WHEN trade_type = 'BUY' THEN -quantity ELSE quantity END * price) AS cash
    FROM calendar c JOIN valid v ON v.trade_date <= c.day GROUP BY ALL
),
report AS (
    SELECT b.day AS trade_date, b.trader_id, count(*) FILTER (WHERE held <> 0) AS open_positions,
           CAST(sum(abs(held) * mark) AS DECIMAL(28,2)) AS gross_value,
           CAST(sum(held * mark) AS DECIMAL(28,2)) AS net_value,
           CAST((SELECT coalesce(sum(r.realised_pnl), 0) FROM realised r
                 WHERE r.trader_id = b.trader_id AND r.trade_date <= b.day) AS DECIMAL(28,2)) AS realised_pnl,
           CAST(sum(held * mark) + sum(cash) AS DECIMAL(28,2)) AS total_pnl
    FROM books b JOIN marks m ON m.day = b.day AND m.symbol = b.symbol
    GROUP BY b.day, b.trader_id
)
SELECT trade_date, trader_id, open_positions, gross_value, net_value, realised_pnl,
       CAST(total_pnl - realised_pnl AS DECIMAL(28,2)) AS unrealised_pnl, total_pnl,
       CAST(total_pnl - coalesce(lag(total_pnl) OVER (PARTITION BY trader_id ORDER BY trade_date), 0) AS DECIMAL(28,2)) AS day_pnl
FROM report
