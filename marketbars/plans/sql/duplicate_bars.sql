-- (Symbol, Date) pairs with more than one row: row count and distinct versions.
WITH versions AS (
  SELECT Date, Symbol, Company, Open, High, Low, Close, PrevClose, DailyReturnPct, DailyRange,
         RangePct, GapPct, Volume, TradedValue, Trades, count(*) AS n
  FROM bar_history GROUP BY ALL)
SELECT Symbol, Date, sum(n) AS Rows, count(*) AS Versions
FROM versions GROUP BY Symbol, Date HAVING sum(n) > 1
