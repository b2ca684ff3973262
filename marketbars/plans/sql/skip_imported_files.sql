-- Whether the import ledger lists each loadable daily file name.
WITH cand AS (
  SELECT FileName, CAST(try_strptime(substr(FileName, 5, 10), '%Y-%m-%d') AS DATE) AS FileDate
  FROM (SELECT DISTINCT file_name AS FileName FROM bhav_rows)
  WHERE regexp_matches(FileName, '^nse_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$')
    AND try_strptime(substr(FileName, 5, 10), '%Y-%m-%d') IS NOT NULL)
SELECT c.FileName, c.FileName IN (SELECT FileName FROM import_ledger) AS Imported FROM cand c
