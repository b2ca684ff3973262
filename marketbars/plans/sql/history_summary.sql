-- Rows, exact distinct non-null symbols and date range of the stored history.
SELECT count(*) AS Rows, count(DISTINCT Symbol) AS Symbols, min(Date) AS FirstDate, max(Date) AS LastDate
FROM bar_history
