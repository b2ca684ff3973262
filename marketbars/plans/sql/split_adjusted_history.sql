-- Each bar's prices times, and volume over, the product of all later split ratios of its symbol.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
stated AS (
  SELECT *, lag(Close) OVER (PARTITION BY Symbol ORDER BY Date) AS Before FROM series),
ratios AS (
  SELECT *, CASE WHEN PrevClose > 0 AND Before > 0 AND (PrevClose / Before < 0.85 OR PrevClose / Before > 1.15)
                 THEN PrevClose / Before ELSE 1 END AS Ratio
  FROM stated),
factors AS (
  SELECT *, coalesce(product(Ratio) OVER (PARTITION BY Symbol ORDER BY Date
                                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS AdjFactor
  FROM ratios)
SELECT Symbol, Date, Close, AdjFactor, Open * AdjFactor AS AdjOpen, High * AdjFactor AS AdjHigh,
       Low * AdjFactor AS AdjLow, Close * AdjFactor AS AdjClose, Volume / AdjFactor AS AdjVolume
FROM factors
