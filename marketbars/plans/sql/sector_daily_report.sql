-- Stocks, advances, declines, mean return and traded value of each day and sector.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
sectors AS (SELECT DISTINCT Stock, Sector FROM stock_master WHERE Sector IS NOT NULL)
SELECT s.Date, m.Sector, count(*) AS Stocks,
       count(*) FILTER (WHERE s.DailyReturnPct > 0) AS Advances,
       count(*) FILTER (WHERE s.DailyReturnPct < 0) AS Declines,
       avg(s.DailyReturnPct) AS AvgReturnPct, sum(s.TradedValue) AS TradedValue
FROM series s LEFT JOIN sectors m ON m.Stock = s.Symbol
GROUP BY s.Date, m.Sector
