-- Every distinct date cell text of the landed files with its day-first parse.
WITH lines AS (
  SELECT file_name AS FileName,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                                 THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS c,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS n
  FROM bhav_rows),
pos AS (
  SELECT FileName, c,
         coalesce(list_position(n, 'TradDt'), list_position(n, 'DATE1'), list_position(n, 'Date')) AS p_Date,
         coalesce(list_position(n, 'TckrSymb'), list_position(n, 'SYMBOL'), list_position(n, 'Symbol')) AS p_Symbol,
         coalesce(list_position(n, 'FinInstrmNm'), list_position(n, 'NAME OF COMPANY'), list_position(n, 'Company')) AS p_Company,
         coalesce(list_position(n, 'OpnPric'), list_position(n, 'OPEN'), list_position(n, 'OPEN_PRICE'), list_position(n, 'Open')) AS p_Open,
         coalesce(list_position(n, 'HghPric'), list_position(n, 'HIGH'), list_position(n, 'HIGH_PRICE'), list_position(n, 'High')) AS p_High,
         coalesce(list_position(n, 'LwPric'), list_position(n, 'LOW'), list_position(n, 'LOW_PRICE'), list_position(n, 'Low')) AS p_Low,
         coalesce(list_position(n, 'ClsPric'), list_position(n, 'CLOSE'), list_position(n, 'CLOSE_PRICE'), list_position(n, 'Close')) AS p_Close,
         coalesce(list_position(n, 'PrvsClsgPric'), list_position(n, 'PREVCLOSE'), list_position(n, 'PREV_CLOSE'), list_position(n, 'PrevClose')) AS p_PrevClose,
         coalesce(list_position(n, 'TtlTradgVol'), list_position(n, 'TTL_TRD_QNTY'), list_position(n, 'TtlTrdQty'), list_position(n, 'TotTrdQty'), list_position(n, 'TOTTRDQTY'), list_position(n, 'Volume')) AS p_Volume,
         coalesce(list_position(n, 'TtlTrfVal'), list_position(n, 'TTL_TRD_VAL'), list_position(n, 'TURNOVER_LACS'), list_position(n, 'TradedValue')) AS p_TradedValue,
         coalesce(list_position(n, 'TtlNbOfTxsExctd'), list_position(n, 'NO_OF_TRADES'), list_position(n, 'Trades')) AS p_Trades,
         coalesce(list_position(n, 'SctySrs'), list_position(n, 'SERIES')) AS p_Series
  FROM lines)
SELECT Raw, CAST(coalesce(try_strptime(trim(Raw), '%Y-%m-%d'), try_strptime(trim(Raw), '%d-%m-%Y'), try_strptime(trim(Raw), '%d-%b-%Y'), try_strptime(trim(Raw), '%d-%m-%Y %H:%M'), try_strptime(trim(Raw), '%Y-%m-%d %H:%M:%S')) AS DATE) AS Parsed
FROM (SELECT DISTINCT c[p_Date] AS Raw FROM pos WHERE c[p_Date] IS NOT NULL)
