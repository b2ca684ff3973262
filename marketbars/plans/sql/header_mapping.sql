-- The source header name feeding each canonical column, per landed file.
WITH f AS (
  SELECT DISTINCT file_name AS FileName, list_transform(string_split(header, ','), lambda x: trim(x)) AS n FROM bhav_rows),
m AS (
  SELECT FileName, [
    {'c': 'Date', 's': CASE WHEN list_contains(n, 'TradDt') THEN 'TradDt' WHEN list_contains(n, 'DATE1') THEN 'DATE1' WHEN list_contains(n, 'Date') THEN 'Date' END},
    {'c': 'Symbol', 's': CASE WHEN list_contains(n, 'TckrSymb') THEN 'TckrSymb' WHEN list_contains(n, 'SYMBOL') THEN 'SYMBOL' WHEN list_contains(n, 'Symbol') THEN 'Symbol' END},
    {'c': 'Company', 's': CASE WHEN list_contains(n, 'FinInstrmNm') THEN 'FinInstrmNm' WHEN list_contains(n, 'NAME OF COMPANY') THEN 'NAME OF COMPANY' WHEN list_contains(n, 'Company') THEN 'Company' END},
    {'c': 'Open', 's': CASE WHEN list_contains(n, 'OpnPric') THEN 'OpnPric' WHEN list_contains(n, 'OPEN') THEN 'OPEN' WHEN list_contains(n, 'OPEN_PRICE') THEN 'OPEN_PRICE' WHEN list_contains(n, 'Open') THEN 'Open' END},
    {'c': 'High', 's': CASE WHEN list_contains(n, 'HghPric') THEN 'HghPric' WHEN list_contains(n, 'HIGH') THEN 'HIGH' WHEN list_contains(n, 'HIGH_PRICE') THEN 'HIGH_PRICE' WHEN list_contains(n, 'High') THEN 'High' END},
    {'c': 'Low', 's': CASE WHEN list_contains(n, 'LwPric') THEN 'LwPric' WHEN list_contains(n, 'LOW') THEN 'LOW' WHEN list_contains(n, 'LOW_PRICE') THEN 'LOW_PRICE' WHEN list_contains(n, 'Low') THEN 'Low' END},
    {'c': 'Close', 's': CASE WHEN list_contains(n, 'ClsPric') THEN 'ClsPric' WHEN list_contains(n, 'CLOSE') THEN 'CLOSE' WHEN list_contains(n, 'CLOSE_PRICE') THEN 'CLOSE_PRICE' WHEN list_contains(n, 'Close') THEN 'Close' END},
    {'c': 'PrevClose', 's': CASE WHEN list_contains(n, 'PrvsClsgPric') THEN 'PrvsClsgPric' WHEN list_contains(n, 'PREVCLOSE') THEN 'PREVCLOSE' WHEN list_contains(n, 'PREV_CLOSE') THEN 'PREV_CLOSE' WHEN list_contains(n, 'PrevClose') THEN 'PrevClose' END},
    {'c': 'Volume', 's': CASE WHEN list_contains(n, 'TtlTradgVol') THEN 'TtlTradgVol' WHEN list_contains(n, 'TTL_TRD_QNTY') THEN 'TTL_TRD_QNTY' WHEN list_contains(n, 'TtlTrdQty') THEN 'TtlTrdQty' WHEN list_contains(n, 'TotTrdQty') THEN 'TotTrdQty' WHEN list_contains(n, 'TOTTRDQTY') THEN 'TOTTRDQTY' WHEN list_contains(n, 'Volume') THEN 'Volume' END},
    {'c': 'TradedValue', 's': CASE WHEN list_contains(n, 'TtlTrfVal') THEN 'TtlTrfVal' WHEN list_contains(n, 'TTL_TRD_VAL') THEN 'TTL_TRD_VAL' WHEN list_contains(n, 'TURNOVER_LACS') THEN 'TURNOVER_LACS' WHEN list_contains(n, 'TradedValue') THEN 'TradedValue' END},
    {'c': 'Trades', 's': CASE WHEN list_contains(n, 'TtlNbOfTxsExctd') THEN 'TtlNbOfTxsExctd' WHEN list_contains(n, 'NO_OF_TRADES') THEN 'NO_OF_TRADES' WHEN list_contains(n, 'Trades') THEN 'Trades' END}
  ] AS pairs FROM f)
SELECT FileName, p.c AS Canonical, p.s AS Source FROM (SELECT FileName, unnest(pairs) AS p FROM m)
