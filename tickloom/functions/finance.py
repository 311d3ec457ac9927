"""SQL expressions for ratios, annualized metrics, par values and stock symbols. All returns are percentages."""

from enum import StrEnum

SESSIONS_PER_YEAR = 240
# The house convention annualizes every return as if it covered this many trading sessions.
HOUSE_RETURN_SESSIONS = 720
# Prefix added to the six-character exchange code in stored symbols.
STORED_SYMBOL_PREFIX = "A"


class Convention(StrEnum):
    """Formula variant to use where the house formulas in existing feature tables differ from the standard ones."""

    HOUSE = "house"
    STANDARD = "standard"


def percent_of(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero."""
    return f"(try_divide({numerator}, {denominator}) * 100)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"(CASE WHEN abs({value}) < double('inf') THEN {value} END)"


def annualized_return(
    growth_factor: str, num_sessions: int, convention: Convention
) -> str:
    """Compute the annualized return from a growth factor over `num_sessions`, or null if the factor is negative."""
    exponent = SESSIONS_PER_YEAR / (
        num_sessions if convention == Convention.STANDARD else HOUSE_RETURN_SESSIONS
    )
    annualized = f"(CASE WHEN {growth_factor} >= 0 THEN (power({growth_factor}, {exponent!r}D) - 1) * 100 END)"
    return finite_or_null(annualized) if exponent > 1 else annualized


def annualized_volatility(volatility: str, convention: Convention) -> str:
    """Annualize volatility: multiply by sqrt(SESSIONS_PER_YEAR), or divide by it under the house convention."""
    return f"({volatility} {'*' if convention == Convention.STANDARD else '/'} sqrt({SESSIONS_PER_YEAR}))"


def parse_par_value(text: str) -> str:
    """Parse a par value as a bigint. Return null unless it is a positive integer of 1 to 18 ASCII digits."""
    return rf"(CASE WHEN {text} RLIKE r'^[0-9]{{1,18}}\z' THEN nullif(try_cast({text} AS bigint), 0) END)"


def restated_shares(shares: str, par: str, new_par: str) -> str:
    """Compute the exact floor of `shares * par / new_par` in decimals, since doubles would lose whole shares."""
    capital = f"(cast({shares} AS decimal(19,0)) * cast({par} AS decimal(18,0)))"
    floored = f"try_cast(try_divide({capital} - pmod({capital}, {new_par}), {new_par}) AS bigint)"
    return f"(CASE WHEN {par} = {new_par} THEN {shares} ELSE {floored} END)"


def to_stored_symbol(exchange_code: str) -> str:
    return f"concat('{STORED_SYMBOL_PREFIX}', {exchange_code})"


def to_source_symbol(stored_symbol: str) -> str:
    return f"substring({stored_symbol}, {len(STORED_SYMBOL_PREFIX) + 1})"
