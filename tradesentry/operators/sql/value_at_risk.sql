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
calendar AS (SELECT trade_date AS day, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM valid)),
marks AS (
    SELECT c.n, v.symbol, (list(v.price ORDER BY v."timestamp" DESC, v.trade_id DESC))[1] AS mark
    FROM calendar c JOIN valid v ON v.trade_date <= c.day GROUP BY ALL
),
ratios AS (
    SELECT m.n, m.symbol, CASE WHEN p.mark > 0 THEN CAST(m.mark AS DOUBLE) / p.mark ELSE 1 END AS ratio
    FROM marks m LEFT JOIN marks p ON p.symbol = m.symbol AND p.n = m.n - 1
),
books AS (
    SELECT trader_id, symbol, sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) * any_value(m.mark) AS value
    FROM valid v JOIN marks m USING (symbol)
    WHERE m.n = (SELECT max(n) FROM calendar)
    GROUP BY trader_id, symbol
    HAVING sum(CASE WHEN trade_type = 'BUY' THEN quantity ELSE -quantity END) <> 0
),
losses AS (
    SELECT b.trader_id, c.n, sum(coalesce(b.value * (1 - r.ratio), 0)) AS loss
    FROM books b CROSS JOIN calendar c LEFT JOIN ratios r ON r.symbol = b.symbol AND r.n = c.n
    WHERE c.n > 1
    GROUP BY ALL
),
ranked AS (
    SELECT trader_id, loss, row_number() OVER (PARTITION BY trader_id ORDER BY loss DESC) AS place,
           count(*) OVER (PARTITION BY trader_id) AS scenarios
    FROM losses
),
tails AS (
    SELECT trader_id, any_value(scenarios) AS scenarios, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
    FROM ranked WHERE place <= scenarios * 5 // 100 + 1
    GROUP BY trader_id
)
SELECT (SELECT max(day) FROM calendar) AS valuation_date, b.trader_id,
       CAST(sum(abs(b.value)) AS DECIMAL(28,2)) AS gross_value,
       coalesce(any_value(t.scenarios), 0) AS scenarios,
       any_value(t.value_at_risk) AS value_at_risk, any_value(t.expected_shortfall) AS expected_shortfall
FROM books b LEFT JOIN tails t USING (trader_id)
GROUP BY b.trader_id
