-- For every stock the ten others whose daily returns correlate most with its own over at least 60 common days.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
series AS (
  SELECT v.Symbol, v.Date, v.DailyReturnPct AS r FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)
  WHERE v.Close IS NOT NULL AND v.DailyReturnPct IS NOT NULL),
pairs AS (
  SELECT a.Symbol, b.Symbol AS Peer, count(*) AS Days, corr(a.r, b.r) AS Correlation
  FROM series a JOIN series b ON a.Date = b.Date AND a.Symbol <> b.Symbol
  GROUP BY a.Symbol, b.Symbol
  HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)),
ranked AS (
  SELECT Symbol, CAST(row_number() OVER (PARTITION BY Symbol ORDER BY round(Correlation, 9) DESC, Peer) AS INTEGER) AS Rank, Peer, Days, Correlation
  FROM pairs)
SELECT * FROM ranked WHERE Rank <= 10
