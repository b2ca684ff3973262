-- Processed bars of every loadable landed file: canonical columns, metrics, rounded prices.
WITH lines AS (
  SELECT file_name AS FileName, line_no AS LineNo,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                                 THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS c,
         list_transform(string_split(header, ','), lambda x: trim(x)) AS n
  FROM bhav_rows),
pos AS (
  SELECT FileName, LineNo, c,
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
  FROM lines),
bars AS (
  SELECT FileName, LineNo, c[p_Series] AS Series,
         CAST(coalesce(try_strptime(trim(c[p_Date]), '%Y-%m-%d'), try_strptime(trim(c[p_Date]), '%d-%m-%Y'), try_strptime(trim(c[p_Date]), '%d-%b-%Y'), try_strptime(trim(c[p_Date]), '%d-%m-%Y %H:%M'), try_strptime(trim(c[p_Date]), '%Y-%m-%d %H:%M:%S')) AS DATE) AS Date,
         c[p_Symbol] AS Symbol,
         CASE WHEN p_Company IS NULL THEN c[p_Symbol] ELSE c[p_Company] END AS Company,
         CASE WHEN regexp_full_match(trim(c[p_Open]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[p_Open]) AS DOUBLE) END AS Open,
         CASE WHEN regexp_full_match(trim(c[p_High]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[p_High]) AS DOUBLE) END AS High,
         CASE WHEN regexp_full_match(trim(c[p_Low]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[p_Low]) AS DOUBLE) END AS Low,
         CASE WHEN regexp_full_match(trim(c[p_Close]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[p_Close]) AS DOUBLE) END AS Close,
         CASE WHEN regexp_full_match(trim(c[p_PrevClose]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[p_PrevClose]) AS DOUBLE) END AS PrevClose,
         CASE WHEN regexp_full_match(trim(c[p_Volume]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(c[p_Volume]) AS DECIMAL(38,8)) = floor(TRY_CAST(trim(c[p_Volume]) AS DECIMAL(38,8))) THEN TRY_CAST(TRY_CAST(trim(c[p_Volume]) AS DECIMAL(38,8)) AS BIGINT) END AS Volume,
         CASE WHEN regexp_full_match(trim(c[p_TradedValue]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(c[p_TradedValue]) AS DOUBLE) END AS TradedValue,
         CASE WHEN regexp_full_match(trim(c[p_Trades]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(c[p_Trades]) AS DECIMAL(38,8)) = floor(TRY_CAST(trim(c[p_Trades]) AS DECIMAL(38,8))) THEN TRY_CAST(TRY_CAST(trim(c[p_Trades]) AS DECIMAL(38,8)) AS BIGINT) END AS Trades,
         p_Series IS NOT NULL AS HasSeries
  FROM pos WHERE p_Date IS NOT NULL AND p_Symbol IS NOT NULL AND p_Open IS NOT NULL AND p_High IS NOT NULL AND p_Low IS NOT NULL AND p_Close IS NOT NULL AND p_PrevClose IS NOT NULL AND p_Volume IS NOT NULL AND p_TradedValue IS NOT NULL AND p_Trades IS NOT NULL),
metrics AS (
  SELECT *,
         (round_even(((Close - nullif(PrevClose, 0)) / nullif(PrevClose, 0) * 100) * 100, 0) / 100 + 0.0) AS DailyReturnPct,
         (round_even((High - Low) * 100, 0) / 100 + 0.0) AS DailyRange,
         (round_even(((High - Low) / nullif(Open, 0) * 100) * 100, 0) / 100 + 0.0) AS RangePct,
         (round_even(((nullif(Open, 0) - nullif(PrevClose, 0)) / nullif(PrevClose, 0) * 100) * 100, 0) / 100 + 0.0) AS GapPct
  FROM bars),
cleaned AS (
  SELECT FileName, LineNo, Date, Symbol, Company,
         (round_even((Open) * 100, 0) / 100 + 0.0) AS Open, (round_even((High) * 100, 0) / 100 + 0.0) AS High, (round_even((Low) * 100, 0) / 100 + 0.0) AS Low, (round_even((Close) * 100, 0) / 100 + 0.0) AS Close,
         (round_even((PrevClose) * 100, 0) / 100 + 0.0) AS PrevClose, DailyReturnPct, DailyRange, RangePct, GapPct, Volume,
         (round_even((TradedValue) * 100, 0) / 100 + 0.0) AS TradedValue, Trades, Series, HasSeries
  FROM metrics)
SELECT FileName, LineNo, Date, Symbol, Company, Open, High, Low, Close, PrevClose, DailyReturnPct, DailyRange, RangePct, GapPct, Volume, TradedValue, Trades FROM cleaned
