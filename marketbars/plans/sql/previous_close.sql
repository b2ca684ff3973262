-- One row per unambiguous (Symbol, Date) with the close of the previous bar of its series.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL)
SELECT u.Symbol, u.Date, u.Close, s.LagClose
FROM uniq u LEFT JOIN (
  SELECT Symbol, Date, lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) AS LagClose FROM series) s
USING (Symbol, Date)
