-- Landed file names numbered in code-point order.
SELECT FileName, CAST(row_number() OVER (ORDER BY FileName) AS INTEGER) AS Position
FROM (SELECT DISTINCT file_name AS FileName FROM bhav_rows)
