"""Column names, header aliases and fixed output layouts of the bar tables."""

from __future__ import annotations

# The eleven canonical bar columns, in the order the cleaner reports them.
CANONICAL = [
    "Date", "Symbol", "Company", "Open", "High", "Low", "Close", "PrevClose",
    "Volume", "TradedValue", "Trades",
]

# Source header names for each canonical column, in priority order: the first
# name present in a file's header feeds the column.  Exchange (UDiFF) names
# come first, then the older bhavcopy names, the canonical name last.
HEADER_ALIASES: dict[str, list[str]] = {
    "Date": ["TradDt", "DATE1", "Date"],
    "Symbol": ["TckrSymb", "SYMBOL", "Symbol"],
    "Company": ["FinInstrmNm", "NAME OF COMPANY", "Company"],
    "Open": ["OpnPric", "OPEN", "OPEN_PRICE", "Open"],
    "High": ["HghPric", "HIGH", "HIGH_PRICE", "High"],
    "Low": ["LwPric", "LOW", "LOW_PRICE", "Low"],
    "Close": ["ClsPric", "CLOSE", "CLOSE_PRICE", "Close"],
    "PrevClose": ["PrvsClsgPric", "PREVCLOSE", "PREV_CLOSE", "PrevClose"],
    "Volume": ["TtlTradgVol", "TTL_TRD_QNTY", "TtlTrdQty", "TotTrdQty", "TOTTRDQTY", "Volume"],
    "TradedValue": ["TtlTrfVal", "TTL_TRD_VAL", "TURNOVER_LACS", "TradedValue"],
    "Trades": ["TtlNbOfTxsExctd", "NO_OF_TRADES", "Trades"],
}

# The series column is only used to keep ordinary shares.
SERIES_ALIASES = ["SctySrs", "SERIES"]

# Columns the snapshot fetcher reads from a raw download.
SNAPSHOT_SYMBOL_ALIASES = ["TckrSymb", "SYMBOL"]
SNAPSHOT_CLOSE_ALIASES = ["ClsPric", "CLOSE"]
SNAPSHOT_VOLUME_ALIASES = ["TtlTradgVol", "TtlTrdQty", "TotTrdQty", "TOTTRDQTY"]

PRICE_COLUMNS = ["Open", "High", "Low", "Close", "PrevClose"]
METRIC_COLUMNS = ["DailyReturnPct", "DailyRange", "RangePct", "GapPct"]
WHOLE_COLUMNS = ["Volume", "Trades"]

# The fifteen columns of a processed bar, in stored order.
PROCESSED = [
    "Date", "Symbol", "Company", "Open", "High", "Low", "Close", "PrevClose",
    "DailyReturnPct", "DailyRange", "RangePct", "GapPct", "Volume", "TradedValue",
    "Trades",
]

PROCESSED_DDL = (
    "Date DATE, Symbol STRING, Company STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, "
    "Close DOUBLE, PrevClose DOUBLE, DailyReturnPct DOUBLE, DailyRange DOUBLE, "
    "RangePct DOUBLE, GapPct DOUBLE, Volume BIGINT, TradedValue DOUBLE, Trades BIGINT"
)

# A processed bar that still knows the landed file and line it came from.
CLEANED = ["FileName", "LineNo"] + PROCESSED

CLEANED_DDL = "FileName STRING, LineNo BIGINT, " + PROCESSED_DDL

LEDGER_DDL = "FileName STRING, FileDate DATE, ImportedAt TIMESTAMP"

INDICATOR_COLUMNS = [
    "LagClose", "Sma9", "Sma44", "Sma200", "Ema20", "Rsi14", "MacdLine",
    "MacdSignal", "MacdHist", "Atr14", "AvgVolume20", "VolumeRatio20",
]
INDICATOR_TABLE = ["Symbol", "Date", "Close", "Volume"] + INDICATOR_COLUMNS

# Substrings that mark exchange-traded funds in a symbol, matched in any case.
FUND_KEYWORDS = ["BEES", "ETF", "GOLD", "LIQUID", "CASE", "SILVER", "LIQ"]

# The series code of ordinary equity shares.
ORDINARY_SERIES = "EQ"
