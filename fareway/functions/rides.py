"""Per-ride column rules: trip timeline, text cleaning, email validity and
JSON publishing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareway.schemas import RIDE_COLUMNS

# A well-formed address: letters, digits or ._%+- ; @ ; letters, digits,
# dots or hyphens ; a dot ; two or more letters ; optionally one final LF.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?\z"

# ISO-8601 local text with microseconds, used when publishing timestamps.
PUBLISH_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_valid(email: Column | str) -> Column:
    """True for a well-formed address; null and anything else give false."""
    return F.coalesce(_col(email).rlike(EMAIL_PATTERN), F.lit(False))


def one_line(text: Column | str) -> Column:
    """Replace every LF with a comma and a space; CR and the rest stay."""
    return F.replace(_col(text), F.lit("\n"), F.lit(", "))


def capitalize_first(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest.

    A character whose upper case is two letters keeps only the first of them
    in upper case, so a second pass changes nothing.
    """
    c, rest = _col(text), 2_147_483_647
    first = F.upper(F.substring(c, 1, 1))
    return F.concat(F.substring(first, 1, 1), F.lower(F.concat(F.substring(first, 2, rest), F.substring(c, 2, rest))))


def expected_dropoff(pickup: Column | str, minutes: Column | str) -> Column:
    """Pickup time plus the ride's duration in minutes; null for over a billion minutes."""
    return F.when(F.abs(_col(minutes)) <= 10**9, F.timestamp_add("MINUTE", _col(minutes), _col(pickup)))


def booking_time(pickup: Column | str, lead: Column | str) -> Column:
    """Booking time: pickup minus the lead time in minutes."""
    return F.timestamp_add("MINUTE", -_col(lead), _col(pickup))


def lead_minutes(booking: Column | str, pickup: Column | str) -> Column:
    """Minutes from booking to pickup, as a double."""
    return (F.unix_micros(_col(pickup)) - F.unix_micros(_col(booking))) / F.lit(60_000_000.0)


def ride_json(columns: list[str] | None = None) -> Column:
    """One ride as JSON text: every field, nulls kept, UTC microsecond times."""
    cols = columns or RIDE_COLUMNS
    return F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": PUBLISH_TIMESTAMP_FORMAT, "timeZone": "UTC"},
    )
