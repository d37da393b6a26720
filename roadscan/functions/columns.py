"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used by the jump audit, in metres.
EARTH_RADIUS_M = 6371000.0

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tick(time: Column | str) -> Column:
    """Simulation time truncated toward zero to whole seconds, as a long.

    12.5 gives 12, -0.5 gives 0 and -1.0 gives -1.  A null time gives a null tick.
    A NaN or infinite time raises instead of inventing a tick; the check is written
    out so it holds whether or not the session runs in ANSI mode.
    """
    t = _col(time).cast("double")
    bad = F.isnan(t) | (F.abs(t) == F.lit(_INF))
    return (
        F.when(t.isNull(), F.lit(None).cast("long"))
        .when(bad, F.raise_error(F.lit("time is NaN or infinite; no tick can be derived")).cast("long"))
        .otherwise(t.cast("long"))
    )


def tick_single(time: Column | str) -> Column:
    """Time rounded to single precision, then truncated toward zero.

    This is how the original jobs read time (through a 32-bit float), so seconds
    above 2**24 are lost: 16777217 becomes 16777216.
    """
    t = _col(time).cast("double")
    bad = F.isnan(t) | (F.abs(t) == F.lit(_INF))
    return (
        F.when(t.isNull(), F.lit(None).cast("long"))
        .when(bad, F.raise_error(F.lit("time is NaN or infinite; no tick can be derived")).cast("long"))
        .otherwise(t.cast("float").cast("long"))
    )


def single(c: Column | str) -> Column:
    """A double rounded to the nearest single-precision value, kept as a double."""
    return _col(c).cast("float").cast("double")


def number_id(id_col: Column | str) -> Column:
    """An id as the original jobs compared it: by its number, given in plain form.

    A 32-bit decimal integer with an optional sign loses its sign and leading zeros
    where they carry nothing, so '007' and '+7' are both '7'.  The original jobs could
    not read other ids; they keep their exact text.
    """
    c = _col(id_col)
    number = F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))
    return F.coalesce(number.cast("string"), c)


def haversine_m(
    lat1: Column | str,
    lon1: Column | str,
    lat2: Column | str,
    lon2: Column | str,
    capped: bool = True,
    radius_m: float = EARTH_RADIUS_M,
) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), d = 2R atan2(sqrt a, sqrt(1-a)).
    With ``capped`` a finite ``a`` is clamped to [0, 1] so rounding near the antipode
    cannot produce NaN; NaN and null pass through.  Without it the formula is
    evaluated exactly as the original job did, including its operation order
    (kilometre radius times the central angle, then times 1000).
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(la2 - la1)
    dlon = F.radians(lo2 - lo1)
    s_lat = F.sin(dlat / 2)
    s_lon = F.sin(dlon / 2)
    a = s_lat * s_lat + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * s_lon * s_lon
    if capped:
        a = (
            F.when(F.isnan(a), a)
            .when(a > F.lit(1.0), F.lit(1.0))
            .when(a < F.lit(0.0), F.lit(0.0))
            .otherwise(a)
        )
        return F.lit(2.0 * radius_m) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.lit(radius_m / 1000.0) * c * F.lit(1000.0)


def disagrees(distance: Column | str, speed: Column | str, tolerance: float) -> Column:
    """True when |distance - speed| > tolerance; null or NaN inputs never qualify.

    Spark orders NaN above every number, so NaN > 10 would be true; the explicit
    guard keeps the usual IEEE meaning of the comparison.
    """
    d, s = _col(distance), _col(speed)
    err = F.abs(d - s)
    return F.coalesce(~F.isnan(err) & (err > F.lit(float(tolerance))), F.lit(False))


def number_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double (Java's form).

    At least one digit follows the point (7.0, 13.89), NaN prints as NaN and values
    at or above ten million use d.dddE<n>.
    """
    return _col(c).cast("string")


def strip_cr(text: Column | str) -> Column:
    """Drop exactly one trailing carriage return."""
    t = _col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)


def int_order(id_col: Column | str) -> Column:
    """Sort key that puts ids in integer order, ids that are not integers first."""
    c = _col(id_col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("decimal(38,0)"))
