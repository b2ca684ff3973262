-- Every stored bar with the sector and market cap of its exact symbol (null when unknown).
SELECT b.Date, b.Symbol, b.Company, b.Open, b.High, b.Low, b.Close, b.PrevClose, b.DailyReturnPct,
       b.DailyRange, b.RangePct, b.GapPct, b.Volume, b.TradedValue, b.Trades, m.Sector, m.MarketCap
FROM bar_history b LEFT JOIN stock_master m ON m.Stock = b.Symbol
