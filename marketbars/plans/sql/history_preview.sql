-- The first five rows of the sorted history.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY Symbol ASC NULLS LAST, Date ASC NULLS LAST, Company ASC NULLS LAST,
           Open ASC NULLS LAST, High ASC NULLS LAST, Low ASC NULLS LAST, Close ASC NULLS LAST,
           PrevClose ASC NULLS LAST, DailyReturnPct ASC NULLS LAST, DailyRange ASC NULLS LAST,
           RangePct ASC NULLS LAST, GapPct ASC NULLS LAST, Volume ASC NULLS LAST,
           TradedValue ASC NULLS LAST, Trades ASC NULLS LAST) AS Position,
         Date, Symbol, Company, Open, High, Low, Close, PrevClose, DailyReturnPct, DailyRange, RangePct,
         GapPct, Volume, TradedValue, Trades
  FROM bar_history)
WHERE Position <= 5
