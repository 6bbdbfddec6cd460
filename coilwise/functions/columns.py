"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The five service types a call can have, in their canonical spelling.
SERVICE_TYPES = ("Maintenance", "Repair", "Installation", "Emergency", "Inspection")

# Earth radius used for great-circle distances, in miles, and miles to kilometres.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- arithmetic


def half_up_ratio(num: str | Column, den: str | Column, places: int, num_scale: int = 0,
                  precision: int = 20) -> Column:
    """Exact ``round(num / 10**num_scale / den, places)`` with halves rounded away from zero.

    ``num`` and ``den`` are integral (longs, or unscaled decimals). The quotient
    is formed in integer arithmetic, so no intermediate rounding can move a value
    across a threshold. A zero or NULL denominator gives NULL.
    """
    n = col(num).cast("long") * F.lit(10**places)
    d = col(den).cast("long") * F.lit(10**num_scale)
    q = _long_div(F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed.cast(DecimalType(38, 0)) / F.lit(Decimal(10**places))
    return F.when(d != 0, scaled.cast(DecimalType(precision, places)))


def settled(value: str | Column) -> Column:
    """A double as a decimal of nine places.

    Sums of doubles differ in their last bits with the order of the rows; this absorbs
    the difference, so that a mean of 7 meets a threshold of 7 on every run.
    """
    return F.round(col(value), 9).cast(DecimalType(28, 9))


def _long_div(a: Column, b: Column) -> Column:
    """Integer division of two non-negative longs."""
    return F.floor(F.try_divide(a.cast(DecimalType(38, 0)), b.cast(DecimalType(38, 0))))


def mean_half_up(values: str | Column, places: int, scale: int = 0,
                 precision: int = 20) -> Column:
    """Aggregate: the mean of an integer or decimal column, rounded half up exactly.

    ``scale`` is the column's decimal scale, so the sum is taken over unscaled
    integers. NULLs are ignored; no values give NULL.
    """
    v = col(values)
    unscaled = (v * F.lit(10**scale)).cast("long") if scale else v.cast("long")
    return half_up_ratio(F.sum(unscaled), F.count(v), places, scale, precision)


def try_ratio(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero denominator."""
    return F.try_divide(col(num), col(den))


def safe_add(*cols: str | Column) -> Column:
    """Row sum with NULL read as 0, so all-NULL gives 0."""
    return sum((F.coalesce(col(c), F.lit(0)) for c in cols[1:]),
               F.coalesce(col(cols[0]), F.lit(0)))


def safe_subtract(*cols: str | Column) -> Column:
    """First column minus the rest, NULL read as 0."""
    out = F.coalesce(col(cols[0]), F.lit(0))
    for c in cols[1:]:
        out = out - F.coalesce(col(c), F.lit(0))
    return out


# ---------------------------------------------------------------- dates


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from start to end: 31 Jan to 1 Feb is 1."""
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole days from start to end."""
    return F.datediff(col(end), col(start))


def season_of(month: str | Column) -> Column:
    """Four meteorological seasons of a month number."""
    m = col(month)
    return (F.when(m.isin(6, 7, 8), "Summer").when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring").otherwise("Fall"))


def is_weekend(day: str | Column) -> Column:
    """Saturday or Sunday (Spark's day of week 7 or 1)."""
    return F.dayofweek(col(day)).isin(1, 7)


def date_lit(value: str | object) -> Column:
    return F.to_date(F.lit(str(value)))


def timestamp_ntz_lit(value: str | object) -> Column:
    return F.to_timestamp_ntz(F.lit(str(value)))


# ---------------------------------------------------------------- text


def normalize_label(c: str | Column, labels: Sequence[str] = SERVICE_TYPES) -> Column:
    """Trim a hand-typed label and map it, ignoring case, to its canonical spelling.

    Values matching none of the labels are returned trimmed.
    """
    trimmed = F.trim(col(c))
    lowered = F.lower(trimmed)
    out = None
    for label in labels:
        cond = lowered == F.lit(label.lower())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(trimmed)


def same_label(c: str | Column, label: str) -> Column:
    """Trimmed, case-insensitive equality with a label."""
    return F.lower(F.trim(col(c))) == F.lit(label.lower())


def blank_to_null(c: str | Column) -> Column:
    """Exactly empty text becomes NULL; white space is kept."""
    return F.nullif(col(c), F.lit(""))


def slugify(c: str | Column) -> Column:
    """Identifier-safe slug: lower case, runs of spaces and dashes to '_',
    other symbols dropped, a leading digit prefixed with '_'. NULL gives ''."""
    s = F.lower(F.coalesce(col(c), F.lit("")))
    s = F.regexp_replace(s, r"[ -]+", "_")
    s = F.regexp_replace(s, r"[^a-z0-9_]", "")
    return F.regexp_replace(s, r"^([0-9])", "_$1")


def strip_space(c: str | Column) -> Column:
    """Cut white space of any kind, tabs and line breaks too, from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def flatten_lines(c: str | Column, joiner: str = ", ") -> Column:
    """Replace each line break (CR LF, LF or CR) with a joiner, then trim."""
    return strip_space(F.regexp_replace(col(c), r"\r\n|\n|\r", joiner))


def document_number(prefix: str, year: Column, number: Column, width: int = 4) -> Column:
    """Codes such as INV-2024-0007: prefix, year and a zero-padded number."""
    return F.format_string(f"{prefix}-%d-%0{width}d", year, number)


def surrogate_key(cols: Sequence[str | Column], null_token: str = "_null_") -> Column:
    """Lower-case hex MD5 of the values' text joined by '-', NULL as a token."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


# ---------------------------------------------------------------- web links


def url_host(c: str | Column) -> Column:
    """Host of a link: schemes removed, cut at the first '/' or '?', port kept."""
    s = col(c)
    for scheme in ("android-app://", "https://", "http://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    s = F.split_part(s, F.lit("/"), F.lit(1))
    return F.split_part(s, F.lit("?"), F.lit(1))


def url_path(c: str | Column) -> Column:
    """Text after the host's first '/' up to '?'; '' when only a query; whole text otherwise."""
    s = col(c)
    for scheme in ("https://", "http://"):
        s = F.replace(s, F.lit(scheme), F.lit(""))
    slash = F.instr(s, "/")
    after = F.substring(s, slash + 1, 1 << 30)
    return (F.when(slash > 0, F.split_part(after, F.lit("?"), F.lit(1)))
            .when(F.instr(s, "?") > 0, F.lit(""))
            .otherwise(s))


def url_parameter(c: str | Column, name: str) -> Column:
    """Value after the first ``name=`` up to the next '&'; NULL if absent or empty."""
    s = col(c)
    marker = f"{name}="
    pos = F.instr(s, marker)
    tail = F.substring(s, pos + len(marker), 1 << 30)
    return F.when(pos > 0, F.nullif(F.split_part(tail, F.lit("&"), F.lit(1)), F.lit("")))


# ---------------------------------------------------------------- geometry


def haversine_miles(lat1: str | Column, lon1: str | Column, lat2: str | Column,
                    lon2: str | Column) -> Column:
    """Great-circle distance in miles on a sphere of radius 3961 miles."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


# ---------------------------------------------------------------- buckets


def width_bucket(c: str | Column, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket: an edge goes to the upper bucket, 0 below, n + 1 from hi up."""
    v = col(c).cast("double")
    inner = F.floor((v - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(n)).cast("int") + 1
    return (F.when(v < F.lit(float(lo)), F.lit(0))
            .when(v >= F.lit(float(hi)), F.lit(n + 1))
            .otherwise(F.least(inner, F.lit(n))))
