"""Strict conversions between strings and ids, timestamps and numbers.

Spark's built-in casts accept whitespace, fractions and partial dates. These functions return null
instead, regardless of the session time zone and ANSI mode.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def integer_id(text: Column) -> Column:
    """Parse an optional sign followed by digits as a 64-bit integer, so ``07`` and ``+7`` both yield 7."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def exact_id(text: Column) -> Column:
    """Parse an id only if it is in canonical decimal form, so ``07`` yields null."""
    parsed_id = integer_id(text)
    return F.when(parsed_id.cast("string") == text, parsed_id)


def exact_time(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``."""
    matches_format = text.rlike(_DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def parse_leading_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from the start of a string."""
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret it in the machine's local time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift it in a DST gap."""
    return F.substring(timestamp.cast("string"), 1, 19)


def probability_text(probability: Column) -> Column:
    """Format a probability with the fewest digits that round-trip: ``1.0``, ``0.25``, ``2.5E-4``.

    Before Java 19, the cast emits an unnecessary 17th digit for some small powers of two, whose
    shortest representation is the first 16 digits rounded up.
    """
    text = probability.cast("string")
    mantissa = F.substring(text, 1, 18).cast("decimal(17,16)")
    shortened = F.concat(F.ceil(mantissa, 15).cast("string"), F.substr(text, F.lit(19)))
    may_have_extra_digit = text.rlike(r"^[0-9]\.[0-9]{16}E") & (
        F.pow(2.0, F.rint(F.log2(probability))) == probability
    )
    return F.coalesce(
        F.when(
            may_have_extra_digit,
            F.when(shortened.cast("double") == probability, shortened),
        ),
        text,
    )
