-- Daily top-50 distinct predictions by score with that day's close, volume and return.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
p AS (SELECT DISTINCT Date, Stock, Score, PredictedReturn FROM predictions),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Date ORDER BY Score DESC NULLS LAST, Stock ASC NULLS LAST,
                                                     PredictedReturn ASC NULLS LAST) AS Rank
  FROM p),
recs AS (
  SELECT r.Date, CAST(r.Rank AS INTEGER) AS Rank, r.Stock, s.Close AS CMP, s.Volume, s.DailyReturnPct AS ReturnPct,
         r.Score, r.PredictedReturn AS ExpectedReturn
  FROM r LEFT JOIN series s ON s.Symbol = r.Stock AND s.Date = r.Date
  WHERE r.Rank <= 50)
SELECT * FROM recs
