-- Twenty-bar average volume; null until 20 bars with known volume.
WITH versions AS (
  SELECT DISTINCT * FROM bar_history WHERE Symbol IS NOT NULL AND Date IS NOT NULL),
uniq AS (
  SELECT v.* FROM versions v
  JOIN (SELECT Symbol, Date FROM versions GROUP BY Symbol, Date HAVING count(*) = 1) k USING (Symbol, Date)),
series AS (SELECT * FROM uniq WHERE Close IS NOT NULL),
w AS (
  SELECT Symbol, Date, Volume,
         CASE WHEN count(*) OVER f = 20 AND count(Volume) OVER f = 20
              THEN sum(Volume) OVER f / 20.0 END AS AvgVolume20
  FROM series
  WINDOW f AS (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT u.Symbol, u.Date, w.AvgVolume20 FROM uniq u LEFT JOIN w USING (Symbol, Date)
