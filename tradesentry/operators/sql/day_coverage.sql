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

, t AS (SELECT trade_date, count(*) AS trade_count, max(created_at) AS last_arrival FROM valid GROUP BY trade_date),
b AS (
    SELECT v.trade_date, count(*) AS breach_rows
    FROM breach_log l JOIN valid v ON l.trade_id = v.trade_id
    GROUP BY v.trade_date
),
r AS (
    SELECT report_date AS trade_date, count(*) AS report_rows, max(generated_at) AS last_generated
    FROM pnl_report WHERE report_date IS NOT NULL GROUP BY report_date
),
days AS (SELECT trade_date FROM t UNION SELECT trade_date FROM b UNION SELECT trade_date FROM r)
SELECT d.trade_date, coalesce(t.trade_count, 0) AS trade_count, t.last_arrival,
       coalesce(b.breach_rows, 0) AS breach_rows, coalesce(r.report_rows, 0) AS report_rows, r.last_generated,
       coalesce(t.trade_count, 0) > 0
         AND (coalesce(r.report_rows, 0) = 0 OR t.last_arrival > r.last_generated) IS TRUE AS needs_report
FROM days d
LEFT JOIN t ON t.trade_date = d.trade_date
LEFT JOIN b ON b.trade_date = d.trade_date
LEFT JOIN r ON r.trade_date = d.trade_date
