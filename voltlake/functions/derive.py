"""Column expressions for derived measures, labels, keys and keyed random draws.

Random draws are *keyed*: ``keyed_uniform(salt, key...)`` hashes the salt and
the row's key with xxhash64 and maps the top 53 bits into (0, 1).  The same
key always gets the same number, whatever the partitioning or the order rows
arrive in, and different salts give independent streams per column.  All
expressions are built-in Spark functions and stay inside generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def keyed_uniform(salt: str, *keys: Column | str) -> Column:
    """A repeatable uniform number in the open interval (0, 1) for each key."""
    h = F.xxhash64(F.lit(salt), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def uniform(u: Column, low: float, high: float) -> Column:
    """Uniform on [low, high) from a uniform ``u``."""
    return F.lit(low) + u * F.lit(high - low)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return (F.lit(low) + F.floor(u * F.lit(high - low + 1))).cast("int")


def normal(u1: Column, u2: Column, mean: float, sd: float) -> Column:
    """Normal(mean, sd) by the Box-Muller transform of two independent uniforms."""
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def exponential(u: Column, mean: float, shift: float = 0.0) -> Column:
    """Exponential with the given mean, plus ``shift``, by inversion."""
    return F.lit(shift) - F.lit(mean) * F.log(u)


def weighted_choice(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """Pick a value by weight: compare ``u`` with the cumulative weights.

    Weights are normalised to sum to 1; the last value takes any rounding rest.
    """
    total = float(sum(w for _, w in choices))
    expr = F.lit(choices[-1][0])
    cumulative = 0.0
    bounds = []
    for value, weight in choices[:-1]:
        cumulative += weight / total
        bounds.append((value, cumulative))
    for value, bound in reversed(bounds):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr


def surrogate_key(prefix: str, number: Column, width: int | None = None) -> Column:
    """``prefix`` plus ``number`` zero-padded to ``width``; longer numbers are kept whole."""
    fmt = f"{prefix}%0{width}d" if width else f"{prefix}%d"
    return F.format_string(fmt, number.cast("long"))


def text_after_first_hyphen(key: Column) -> Column:
    """The text after the first hyphen (the whole text when there is none)."""
    return F.substr(key, F.instr(key, "-") + F.lit(1))


def derived_label(key: Column, function: Column) -> Column:
    """Control-centre label: the key's part between its first and second hyphen,
    ``-Control-``, then the function (``UP-0001``, ``DMS`` -> ``0001-Control-DMS``)."""
    return F.concat(F.split_part(key, F.lit("-"), F.lit(2)), F.lit("-Control-"), function)


# A postal address: '<number> <street>, <town>, <state> <5-digit zip>' with no other comma.
ADDRESS_PATTERN = r"^(\d+) ([^,]+), ([^,]+), ([^,]+) (\d{5})$"


def address_part(address: Column, index: int) -> Column:
    """Piece ``index`` (1 number, 2 street, 3 town, 4 state, 5 zip) of a parsable address."""
    return F.regexp_extract(address, ADDRESS_PATTERN, index)


def compose_address(number: Column, street: Column, town: Column, state: Column, zip_code: Column) -> Column:
    """``<number> <street>, <town>, <state> <zip>``."""
    return F.format_string("%s %s, %s, %s %s", number, street, town, state, zip_code)


def billing_cycle_date(base: str, k: Column, days: Column) -> Column:
    """Base date minus ``k`` whole cycles of ``days`` days."""
    return F.date_sub(F.to_date(F.lit(base)), (k * days).cast("int"))


def date_in_range(u: Column, start: str, end: str) -> Column:
    """A uniform date in [start, end) from a uniform ``u``."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    return F.date_add(s, F.floor(u * F.datediff(e, s)).cast("int"))


def valid_power_factor(pf: Column) -> Column:
    return pf.isNotNull() & ~F.isnan(pf) & (pf > 0) & (pf <= 1)


def reactive_energy(kwh: Column, pf: Column) -> Column:
    """kVArh = kWh * tan(arccos(pf)); null unless 0 < pf <= 1; pf = 1 gives 0."""
    return F.when(valid_power_factor(pf), kwh * F.tan(F.acos(pf)))


def peak_factor(peak_kw: Column, kwh: Column) -> Column:
    """peak demand / (energy / 30 days); null when energy is 0 or either is null."""
    return F.try_divide(peak_kw, kwh / F.lit(30.0))


def peak_demand(kwh: Column, factor: Column) -> Column:
    """Peak demand (kW) as average daily energy (kWh / 30) times a peaking factor."""
    return kwh / F.lit(30.0) * factor


def renewable_output(load_mw: Column, share: Column) -> Column:
    """Renewable generation as a share of load."""
    return load_mw * share


def round_half_even(x: Column, decimals: int) -> Column:
    """Round in double precision with halves to even: rint(x * 10^d) / 10^d.

    0.125 to 2 decimals gives 0.12 and 1.005 gives 1.0; null stays null and
    NaN stays NaN.
    """
    scale = F.lit(float(10**decimals))
    return F.rint(x * scale) / scale


def midnight(reading_date: Column) -> Column:
    """A date's midnight as a timestamp without time zone."""
    return reading_date.cast("timestamp_ntz")


def late_delay_hours(received_at: Column, reading_date: Column) -> Column:
    """Hours from the reading date's midnight to arrival."""
    return F.timestamp_diff("MICROSECOND", midnight(reading_date), received_at) / F.lit(3.6e9)


def is_late(received_at: Column, reading_date: Column, grace_days: int = 7) -> Column:
    """True when a reading arrived after its date's midnight plus ``grace_days``."""
    return received_at > F.timestamp_add("DAY", F.lit(grace_days), midnight(reading_date))
