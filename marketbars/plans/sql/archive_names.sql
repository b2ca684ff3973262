-- Download archive name and daily file name of every trading date.
SELECT Date,
       'BhavCopy_NSE_CM_0_0_0_' || strftime(Date, '%Y%m%d') || '_F_0000.csv.zip' AS ArchiveName,
       'nse_' || strftime(Date, '%Y-%m-%d') || '.csv' AS DailyName
FROM (SELECT DISTINCT Date FROM bar_history WHERE Date IS NOT NULL)
