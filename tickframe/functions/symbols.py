"""Conversions between venue symbols, data lake names and the trading desk's instrument names."""

# The futures month codes, January to December.
MONTH_CODES = "FGHJKMNQUVXZ"

# Venues omit the year from symbols that expire in the current year. Jobs can override it with ``year``.
CURRENT_YEAR = 2020


def to_lake_name(symbol: str, year: int = CURRENT_YEAR) -> str:
    """Convert a symbol to its data lake name, e.g. ``BTC-PERP`` to ``BTCUSDP`` or ``BTC-0327`` to ``BTCH20``.

    The lake stores every market, so symbols in any other format are returned unchanged.
    """
    return rf"""CASE
        WHEN {symbol} RLIKE r'^[^-]+-PERP\z' THEN {_to_perpetual_name(symbol)}
        WHEN {symbol} RLIKE r'^[^-]+-(\d{{4}})?(0[1-9]|1[0-2])\d\d\z' THEN {_to_future_name(symbol, year)}
        ELSE {symbol} END"""


def get_expiry_years(year: int) -> range:
    """Return the desk's three expiry years: 2019 to 2021 if ``year`` is in that range, else centered on ``year``."""
    center_year = CURRENT_YEAR if abs(year - CURRENT_YEAR) <= 1 else year
    return range(center_year - 1, center_year + 2)


def to_instrument_name(symbol: str, year: int = CURRENT_YEAR) -> str:
    """Convert a symbol to the desk's instrument name, or null if the desk does not trade that type.

    Perpetuals use their data lake name, and spot pairs have the underscore removed. A future is mapped only
    if it expires on the last Friday or last Monday of a month, in one of the years from ``get_expiry_years``.
    """
    other_years = "|".join(
        str(expiry_year)
        for expiry_year in get_expiry_years(year)
        if expiry_year != year
    )
    expiry = (
        f"to_date(try_to_timestamp({_extract_expiry_date(symbol, year)}, 'yyyyMMdd'))"
    )
    is_standard_expiry = f"weekday({expiry}) IN (0, 4) AND month(date_add({expiry}, 7)) != month({expiry})"
    return rf"""CASE
        WHEN {symbol} RLIKE r'^[A-Z0-9]+-PERP\z' THEN {_to_perpetual_name(symbol)}
        WHEN {symbol} RLIKE r'^[A-Z0-9]+_[A-Z0-9]+\z' THEN replace({symbol}, '_', '')
        WHEN {symbol} RLIKE r'^[A-Z0-9]+-({other_years})?\d{{4}}\z'
            THEN IF({is_standard_expiry}, {_to_future_name(symbol, year)}, NULL)
        END"""


def to_instrument_label(symbol: str, year: int = CURRENT_YEAR) -> str:
    """Return the instrument name for display, or an empty string if the market has none."""
    return f"coalesce({to_instrument_name(symbol, year)}, '')"


def to_venue_symbol(name: str, year: int = CURRENT_YEAR) -> str:
    """Convert a market name to its venue symbol in ``year``, e.g. ``BTC-20210326`` to ``BTC-0326`` in 2021."""
    return rf"regexp_replace({name}, r'^([A-Z0-9]+-){year}(\d{{4}})\z', '$1$2')"


def _to_perpetual_name(symbol: str) -> str:
    return f"concat(substring_index({symbol}, '-', 1), 'USDP')"


def _to_future_name(symbol: str, year: int) -> str:
    expiry = _extract_expiry_date(symbol, year)
    month_code = f"substr('{MONTH_CODES}', try_cast(substr({expiry}, 5, 2) AS INT), 1)"
    return f"concat(substring_index({symbol}, '-', 1), {month_code}, substr({expiry}, 3, 2))"


def _extract_expiry_date(symbol: str, year: int) -> str:
    """Extract the symbol's date suffix as yyyyMMdd."""
    return f"right(concat('{year}', substring_index({symbol}, '-', -1)), 8)"
