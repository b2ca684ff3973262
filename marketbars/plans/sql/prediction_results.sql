-- Each distinct prediction with the stored return of the stock's next bar and a win/loss label.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
p AS (SELECT DISTINCT Date, Stock, Score, PredictedReturn FROM predictions),
nxt AS (
  SELECT p.Date, p.Stock, p.Score, p.PredictedReturn, min(s.Date) AS NextDate
  FROM p LEFT JOIN series s ON s.Symbol = p.Stock AND s.Date > p.Date
  GROUP BY p.Date, p.Stock, p.Score, p.PredictedReturn),
results AS (
  SELECT n.Date, n.Stock, n.Score AS YesterdayScore, n.PredictedReturn, s.DailyReturnPct AS ActualReturn,
         CASE WHEN s.DailyReturnPct > 0 THEN 'Win' WHEN s.DailyReturnPct <= 0 THEN 'Loss' END AS Result
  FROM nxt n LEFT JOIN series s ON s.Symbol = n.Stock AND s.Date = n.NextDate)
SELECT * FROM results
