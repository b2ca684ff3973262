-- 200-bar simple moving average of the close, from exact sums of hundredths.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
w AS (
  SELECT Symbol, Date,
         CASE WHEN count(*) OVER f = 200
              THEN sum(CAST(round(Close * 100) AS BIGINT)) OVER f / (100.0 * 200) END AS Sma200
  FROM series
  WINDOW f AS (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW))
SELECT u.Symbol, u.Date, w.Sma200 FROM uniq u LEFT JOIN w USING (Symbol, Date)
