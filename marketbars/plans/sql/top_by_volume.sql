-- The 250 most traded rows of each trading day.
SELECT Date, CAST(Position AS INTEGER) AS Position, Symbol, Volume, Close FROM (
  SELECT *, row_number() OVER (PARTITION BY Date ORDER BY Volume DESC NULLS LAST, Symbol ASC NULLS LAST,
           Company ASC NULLS LAST, Open ASC NULLS LAST, High ASC NULLS LAST, Low ASC NULLS LAST,
           Close ASC NULLS LAST, PrevClose ASC NULLS LAST, DailyReturnPct ASC NULLS LAST,
           DailyRange ASC NULLS LAST, RangePct ASC NULLS LAST, GapPct ASC NULLS LAST,
           TradedValue ASC NULLS LAST, Trades ASC NULLS LAST) AS Position
  FROM bar_history WHERE Date IS NOT NULL)
WHERE Position <= 250
