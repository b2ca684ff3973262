-- Weekdays among each as-of date and the four calendar days before it.
SELECT "AsOf", Candidate FROM (
  SELECT a."AsOf", CAST(a."AsOf" - INTERVAL (k) DAY AS DATE) AS Candidate
  FROM (SELECT DISTINCT Date AS "AsOf" FROM predictions WHERE Date IS NOT NULL) a, range(5) t(k))
WHERE isodow(Candidate) <= 5
