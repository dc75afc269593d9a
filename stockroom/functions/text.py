"""Column expressions that turn typed-by-hand spreadsheet cells into clean values.

Every function here returns a Spark ``Column`` built from built-in functions, so
the work stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of keys and cells: ASCII white space plus the
# Unicode space separators a spreadsheet lets through (no-break space and friends).
WHITESPACE = (
    " \t\n\r\x0b\x0c"  # ASCII space, tab, line feed, carriage return, vertical tab, form feed
    "\x85\xa0\u1680"  # next line, no-break space, ogham space mark
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"  # en quad .. hair space
    "\u2028\u2029\u202f\u205f\u3000"  # line/paragraph separators, narrow/medium/ideographic spaces
)

# A number as typed: optional sign, digits (optionally grouped in threes with
# commas), optional fraction, optional exponent.  Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Dates are accepted as yyyy-MM-dd or yyyy-MM-dd HH:mm:ss, nothing else.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and no-break spaces too); keep case."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_key(c: Column | str) -> Column:
    """A SKU key as text with surrounding white space removed."""
    return strip_ws(_col(c).cast("string"))


def is_blank(c: Column | str) -> Column:
    """True for a null cell or one that is empty after trimming."""
    t = strip_ws(_col(c).cast("string"))
    return t.isNull() | (t == F.lit(""))


def is_number(c: Column | str) -> Column:
    """True when the trimmed cell matches the accepted number shape (null stays null)."""
    return strip_ws(_col(c).cast("string")).rlike(NUMBER_PATTERN)


def trimmed_text(c: Column | str) -> Column:
    """The cell as text with surrounding white space removed (input to the ``*_from_text`` parsers)."""
    return strip_ws(_col(c).cast("string"))


def number_from_text(t: Column) -> Column:
    """:func:`parse_number` for text that is already trimmed."""
    value = F.replace(t, F.lit(","), F.lit("")).try_cast("double")
    # An exponent too large for a double reads as infinity; that is no quantity.
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_number(c: Column | str) -> Column:
    """Parse a dirty numeric cell to double; anything that is not a number is null.

    Thousands commas are accepted only in groups of three.  ``NaN``, ``inf``,
    ``12d``, ``n/a``, ``-`` and the empty string are all null, and so are NaN and
    infinities in typed numeric input (their text fails the pattern) and numbers
    too large for a double.
    """
    return number_from_text(trimmed_text(c))


def is_timestamp_text(c: Column | str) -> Column:
    """True when the trimmed cell has the accepted date or date-time shape."""
    return strip_ws(_col(c).cast("string")).rlike(DATE_PATTERN)


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``.

    The text must name a real calendar date and time (``2025-02-30`` is null);
    other formats such as ``dd/MM/yyyy`` or ``TBD`` are null.  No time zone is
    involved: date-only cells go through ``try_to_date``, and date-time cells have
    their wall-clock fields assembled directly.
    """
    return timestamp_from_text(trimmed_text(c))


def timestamp_from_text(t: Column) -> Column:
    """:func:`parse_timestamp` for text that is already trimmed."""
    shaped = t.rlike(DATE_PATTERN)

    def part(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    with_time = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(16,6)")
    )
    is_date_only = F.length(t) == 10
    # Seconds of 60 would roll over to the next minute; they name no real time.
    return (
        F.when(shaped & is_date_only, F.try_to_date(t, "yyyy-MM-dd").cast("timestamp_ntz"))
        .when(shaped & (part(18, 2) < 60), with_time)
    )


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a ``date``."""
    return F.trunc(_col(c).cast("date"), "month")
