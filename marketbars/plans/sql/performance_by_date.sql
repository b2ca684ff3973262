-- The six prediction measures over all known results up to and including each date.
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
  FROM nxt n LEFT JOIN series s ON s.Symbol = n.Stock AND s.Date = n.NextDate),
known AS (SELECT * FROM results WHERE ActualReturn IS NOT NULL),
d AS (SELECT Date, count(*) AS total,
         count(*) FILTER (WHERE Result = 'Win') AS wins,
         count(*) FILTER (WHERE PredictedReturn IS NOT NULL AND sign(PredictedReturn) = sign(ActualReturn)) AS agree,
         count(*) FILTER (WHERE ActualReturn > 0) AS n_pos,
         sum(CAST(round(ActualReturn * 100) AS BIGINT)) FILTER (WHERE ActualReturn > 0) AS s_pos,
         count(*) FILTER (WHERE ActualReturn < 0) AS n_neg,
         sum(CAST(round(ActualReturn * 100) AS BIGINT)) FILTER (WHERE ActualReturn < 0) AS s_neg FROM known GROUP BY Date),
c AS (
  SELECT Date,
         sum(total) OVER f AS total, sum(wins) OVER f AS wins, sum(agree) OVER f AS agree,
         sum(n_pos) OVER f AS n_pos, coalesce(sum(s_pos) OVER f, 0) AS s_pos,
         sum(n_neg) OVER f AS n_neg, coalesce(sum(s_neg) OVER f, 0) AS s_neg
  FROM d WINDOW f AS (ORDER BY Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT Date, CASE WHEN total > 0 THEN 100.0 * agree / total END AS Accuracy,
       CASE WHEN total > 0 THEN 100.0 * wins / total END AS WinRate,
       CASE WHEN n_pos > 0 THEN s_pos / (100.0 * n_pos) END AS AverageReturn,
       CASE WHEN n_neg > 0 THEN s_neg / (100.0 * n_neg) END AS AverageLoss,
       CAST(total AS BIGINT) AS TotalPredictions, CAST(wins AS BIGINT) AS SuccessfulPredictions FROM c
