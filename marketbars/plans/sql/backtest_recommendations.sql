-- Daily results of buying the top 10 predicted stocks at the close and selling at their next bar.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
nxt AS (
  SELECT Symbol, Date, lead(DailyReturnPct) OVER (PARTITION BY Symbol ORDER BY Date) AS NextReturn FROM series),
p AS (SELECT DISTINCT Date, Stock, Score, PredictedReturn FROM predictions),
r AS (
  SELECT *, row_number() OVER (PARTITION BY Date ORDER BY Score DESC NULLS LAST, Stock ASC NULLS LAST,
                                                     PredictedReturn ASC NULLS LAST) AS Rank
  FROM p),
days AS (
  SELECT r.Date, count(*) AS Trades, avg(n.NextReturn) AS ReturnPct
  FROM r JOIN nxt n ON n.Symbol = r.Stock AND n.Date = r.Date
  WHERE r.Rank <= 10 AND n.NextReturn IS NOT NULL GROUP BY r.Date),
market AS (SELECT Date, avg(NextReturn) AS MarketPct FROM nxt GROUP BY Date),
capital AS (
  SELECT *, product(1 + ReturnPct / 100) OVER (ORDER BY Date) AS Equity,
         product(1 + MarketPct / 100) OVER (ORDER BY Date) AS MarketEquity
  FROM days JOIN market USING (Date))
SELECT Date, Trades, ReturnPct, MarketPct, Equity, MarketEquity,
       100 * (1 - Equity / greatest(1, max(Equity) OVER (ORDER BY Date))) AS DrawdownPct
FROM capital
