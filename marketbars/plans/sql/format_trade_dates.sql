-- Every trading date in the stored, compact, ISO and label text forms.
SELECT Date,
       strftime(Date, '%Y-%m-%d') || ' 00:00:00' AS Stored,
       strftime(Date, '%Y%m%d') AS Compact,
       strftime(Date, '%Y-%m-%d') AS Iso,
       strftime(Date, '%d-%b-%Y') AS Label
FROM (SELECT DISTINCT Date FROM bar_history WHERE Date IS NOT NULL)
