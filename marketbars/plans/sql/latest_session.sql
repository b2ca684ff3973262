-- Newest lookback weekday with bars of a symbol that is not a fund.
WITH asofs AS (SELECT DISTINCT Date AS "AsOf" FROM predictions WHERE Date IS NOT NULL),
cand AS (
  SELECT "AsOf", Candidate FROM (
    SELECT a."AsOf", CAST(a."AsOf" - INTERVAL (k) DAY AS DATE) AS Candidate FROM asofs a, range(5) t(k))
  WHERE isodow(Candidate) <= 5),
traded AS (
  SELECT DISTINCT Date FROM bar_history
  WHERE Date IS NOT NULL
    AND NOT coalesce(regexp_matches(Symbol, '(?i)(BEES|ETF|GOLD|LIQUID|CASE|SILVER|LIQ)'), false))
SELECT c."AsOf", max(c.Candidate) AS Session
FROM cand c JOIN traded t ON t.Date = c.Candidate
GROUP BY c."AsOf"
