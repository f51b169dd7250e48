"""Billing-period and UTC calendar expressions.

A billing period runs from 00:00 UTC on the anchor day (the 22nd) to 00:00 UTC on the
anchor day of the following month, half-open.  Every expression here works on the
instant itself (``unix_micros``), so results never depend on the session time zone.
All of them are plain Catalyst expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_DAY = 22
MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

# Accepted instant text: date, 'T' or one space, time, optional fraction, optional 'Z' or +-HH:MM.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_anchor(anchor_day: int) -> int:
    if not 1 <= anchor_day <= 28:
        raise ValueError(f"anchor_day must exist in every month (1 to 28), got {anchor_day}")
    return anchor_day


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding the instant (floor division)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def period_start_date(day: str | Column, anchor_day: int = ANCHOR_DAY) -> Column:
    """Start date of the billing period holding a UTC date."""
    k = _check_anchor(anchor_day) - 1
    return F.date_add(F.trunc(F.date_sub(_col(day), k), "MM"), k)


def date_to_ms(day: str | Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MILLIS_PER_DAY)


def ms_to_utc_date(ms: str | Column) -> Column:
    """UTC date containing an epoch-millisecond instant."""
    m = _col(ms).cast("long")
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("int"))


def period_bounds_ms(ts: str | Column, anchor_day: int = ANCHOR_DAY) -> tuple[Column, Column]:
    """(service_period_start_ms, service_period_end_ms) of the period holding an instant."""
    start = period_start_date(utc_date(ts), anchor_day)
    return date_to_ms(start), date_to_ms(F.add_months(start, 1))


def with_billing_period(df, ts_col: str = "ts", anchor_day: int = ANCHOR_DAY,
                        start: str = "service_period_start_ms", end: str = "service_period_end_ms"):
    """Add the half-open billing period bounds of ``ts_col`` as epoch-millisecond columns."""
    s, e = period_bounds_ms(ts_col, anchor_day)
    return df.withColumns({start: s, end: e})


def with_period_dates(df, start: str = "service_period_start_ms", end: str = "service_period_end_ms"):
    """Add ``period_start_date`` and ``period_end_date`` (the exclusive end's UTC date) and ``days``."""
    s, e = ms_to_utc_date(start), ms_to_utc_date(end)
    return df.withColumns({"period_start_date": s, "period_end_date": e, "days": F.datediff(e, s)})


def previous_period_start_ms(start_ms: str | Column) -> Column:
    """Start of the period that ends where the given one starts."""
    return date_to_ms(F.add_months(ms_to_utc_date(start_ms), -1))


def next_period_start_ms(start_ms: str | Column) -> Column:
    return date_to_ms(F.add_months(ms_to_utc_date(start_ms), 1))


def is_period_start_ms(ms: str | Column, anchor_day: int = ANCHOR_DAY) -> Column:
    """True when the instant is exactly 00:00 UTC on the anchor day."""
    m = _col(ms).cast("long")
    return (F.pmod(m, F.lit(MILLIS_PER_DAY)) == 0) & (F.dayofmonth(ms_to_utc_date(m)) == anchor_day)


def iso_utc_text(ts: str | Column) -> Column:
    """Instant as 'YYYY-MM-DDTHH:MM:SS+00:00', with '.ffffff' only when microseconds are non-zero."""
    micros = F.unix_micros(_col(ts))
    day = utc_day_number(ts)
    sod = micros - day.cast("long") * F.lit(MICROS_PER_DAY)
    secs = (sod / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros, F.lit(1_000_000))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    hms = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                      two(F.pmod(secs, F.lit(60))))
    frac_text = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(micros.isNotNull(), F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), hms, frac_text, F.lit("+00:00")))


def parse_instant(text: str | Column) -> Column:
    """Parse ISO-8601 instant text; no offset means UTC.  Anything else (or an impossible date) is null."""
    t = _col(text)
    has_offset = t.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    normalised = F.when(has_offset, F.regexp_replace(t, " ", "T")).otherwise(F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z")))
    return F.when(t.rlike(INSTANT_PATTERN), F.try_to_timestamp(normalised))


def period_of_instant(instant, anchor_day: int = ANCHOR_DAY):
    """Billing period (start, end) of one Python ``datetime``, as UTC-aware datetimes.

    Used for request parameters, so that filters compare the raw ``ts`` column with literal
    bounds and are pushed into the Parquet scan.  A naive instant is taken as UTC.
    """
    from datetime import datetime, timedelta, timezone

    _check_anchor(anchor_day)
    utc = instant.replace(tzinfo=timezone.utc) if instant.tzinfo is None else instant.astimezone(timezone.utc)
    # Moved back by the anchor's days, periods are calendar months.
    shift = timedelta(days=anchor_day - 1)
    first = datetime.combine((utc - shift).date().replace(day=1), datetime.min.time(), timezone.utc)
    following = (first + timedelta(days=31)).replace(day=1)
    return first + shift, following + shift


def to_epoch_ms(dt) -> int:
    return int(dt.timestamp() * 1000)
