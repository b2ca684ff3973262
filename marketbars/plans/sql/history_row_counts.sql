-- Rows per calendar month; rows without a date form one group with a null month.
SELECT CAST(date_trunc('month', Date) AS DATE) AS Month, count(*) AS Rows
FROM bar_history
GROUP BY 1
