"""SQL expressions for crossover signals: 1 for an upward cross, -1 for a downward cross, otherwise 0."""

from tickloom.functions.finance import Convention

# Treat values within this tolerance as equal, so floating-point error never triggers a signal.
TIE_TOLERANCE = 1e-8
# A breakout requires the band to lie beyond this multiple of the middle band.
WIDE_UPPER_BAND = 1.15
WIDE_LOWER_BAND = 0.85


def compare_lines(line: str, reference: str, tolerance: float = TIE_TOLERANCE) -> str:
    """Return 1 if `line` is above `reference`, -1 if below, 0 if within `tolerance`, and null if either is null."""
    diff = f"({line} - {reference})"
    return (
        f"(CASE WHEN abs({diff}) <= {tolerance!r}D THEN 0 ELSE int(signum({diff})) END)"
    )


def crossover(side: str, previous_side: str) -> str:
    """Signal when a line moves to a different side than in the previous row. A null `previous_side` never signals."""
    return f"tinyint(CASE WHEN {side} != {previous_side} THEN {side} WHEN {side} IS NOT NULL THEN 0 END)"


def band_breakout(
    upper_cross: str,
    lower_cross: str,
    bands: tuple[str, str, str],
    convention: Convention,
) -> str:
    """Signal when the close price breaks out of sufficiently wide (lower, middle, upper) bands.

    The house convention applies the upper band's width check to the lower band, so positive prices never yield -1.
    """
    lower, middle, upper = bands
    is_upper_wide = f"{compare_lines(upper, f'{WIDE_UPPER_BAND}D * {middle}')} = 1"
    if convention == Convention.STANDARD:
        is_lower_wide = f"{compare_lines(lower, f'{WIDE_LOWER_BAND}D * {middle}')} = -1"
    else:
        is_lower_wide = f"{compare_lines(lower, f'{WIDE_UPPER_BAND}D * {middle}')} = 1"
    return f"""tinyint(CASE
        WHEN {upper_cross} = 1 AND {is_upper_wide} THEN 1
        WHEN {lower_cross} = -1 AND {is_lower_wide} THEN -1
        WHEN {middle} IS NOT NULL THEN 0 END)"""
