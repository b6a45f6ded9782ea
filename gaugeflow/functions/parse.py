"""Column expressions that turn raw export and sheet text into typed values.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage codegen next to the scan and never leaves the JVM. Malformed text
becomes NULL instead of failing the job (ANSI mode would otherwise raise on a
plain cast); the quality operators count those NULLs separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type of rain amounts and of sums over measurements: 18 decimals, more
# than a double can tell apart at the size of any measured value, and 20 digits
# before the point.
AMOUNT_TYPE = "decimal(38,18)"

_ISO_DAY = r"^(\d{4}-\d{2}-\d{2})"
_DMY_DAY = r"^(\d{2}/\d{2}/\d{4})"
# Local wall-clock layouts found in gauge exports.
_TS_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_TS_ZULU = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,3})?Z$"
_TS_DMY = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
_FILE_MONTH = r"(\d{4})_(\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """Trimmed text with every decimal comma turned into a dot."""
    return F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))


# Plain decimal notation: optional sign, ASCII digits, at most one point.
_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def parse_decimal(c: Column | str, dtype: str = AMOUNT_TYPE) -> Column:
    """Exact number from export text such as ``' 0,2'``; NULL if not a plain number.

    ``NaN``, ``Infinity``, ``1.234,5`` (which becomes ``1.234.5``), ``n/d``,
    ``<0.01``, scientific notation and blanks give NULL; so does a value too
    large for ``dtype``. Blanks around the number are ignored.
    """
    t = number_text(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast(dtype))


def parse_measure(c: Column | str) -> Column:
    """Sample measurement as the double nearest to its plain decimal text, else NULL.

    The same text counts as a number as in ``parse_decimal``, whatever its
    length; one too large for a double is no number.
    """
    t = number_text(c)
    value = t.try_cast("double")
    return F.when(t.rlike(_PLAIN_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_bad_number(c: Column | str) -> Column:
    """True when the text is present (not NULL, not blank) yet no finite number."""
    return ~is_blank(c) & parse_measure(c).isNull()


def day_of(c: Column | str) -> Column:
    """Calendar day written at the start of the text, ISO or day/month/year.

    No time zone is applied: the day is the date as written, so
    ``2024-06-08T19:10:00.000Z`` is 2024-06-08. Impossible dates give NULL.
    A regular expression checks the layout; the fields are fixed-width
    substrings, which is cheaper than a date formatter on every row.
    """
    c = _col(c)

    def ymd(y: Column, m: Column, d: Column) -> Column:
        zero = F.lit(0)
        return F.try_make_timestamp_ntz(
            y.cast("int"), m.cast("int"), d.cast("int"), zero, zero, zero.cast("decimal(8,6)")
        ).cast("date")

    iso = ymd(F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2))
    dmy = ymd(F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(_ISO_DAY), iso).when(c.rlike(_DMY_DAY), dmy)


def sample_day(c: Column | str) -> Column:
    """Sampling day: the whole trimmed text must be one ISO or d/m/y date."""
    t = F.trim(_col(c))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    dmy = F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def _make_ts(y, mo, d, h, mi, s) -> Column:
    return F.try_make_timestamp_ntz(
        y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s
    )


def _cast_or(text: Column, from_fields: Column) -> Column:
    return F.coalesce(text.try_cast("timestamp_ntz"), from_fields)


def local_time(c: Column | str) -> Column:
    """Local time of a reading as ``timestamp_ntz``, independent of session zone.

    Accepted layouts: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss.000Z``
    (the ``Z`` is ignored: exports write local time) and ``dd/MM/yyyy HH:mm``.
    Other text, or an impossible date or time, gives NULL. One regular
    expression checks the layout, then a cast reads ISO text at once. Only what
    the cast refuses, such as second 60, is put together from its fields.
    """
    c = _col(c)

    def sub(pos: int, length: int) -> Column:
        return F.substring(c, pos, length)

    iso_like = _make_ts(
        sub(1, 4), sub(6, 2), sub(9, 2), sub(12, 2), sub(15, 2), sub(18, 2).cast("decimal(8,6)")
    )
    zulu_seconds = F.regexp_extract(c, r"T\d{2}:\d{2}:(\d{2}(\.\d{1,3})?)Z$", 1).cast("decimal(8,6)")
    zulu = _make_ts(sub(1, 4), sub(6, 2), sub(9, 2), sub(12, 2), sub(15, 2), zulu_seconds)
    dmy = _make_ts(
        sub(7, 4), sub(4, 2), sub(1, 2), sub(12, 2), sub(15, 2), F.lit(0).cast("decimal(8,6)")
    )
    return (
        F.when(c.rlike(_TS_ISO), _cast_or(c, iso_like))
        .when(c.rlike(_TS_ZULU), _cast_or(c, zulu))
        .when(c.rlike(_TS_DMY), dmy)
    )


def parsed_once(**columns: Column) -> Column:
    """``columns`` as a generator of one row, for ``select``.

    Spark moves a filter on plain parsed columns below their parsing, and so
    would parse every text twice; it leaves generated columns as they are.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def hour_start(time: Column) -> Column:
    """Start of the hour of a ``timestamp_ntz``; ``date_trunc`` would go through the session zone."""
    day, zero = time.cast("date"), F.lit(0)
    return F.try_make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.hour(time), zero, zero.cast("decimal(8,6)")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one ``timestamp_ntz`` to another, the same in any session zone."""

    def of_day(time: Column) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.extract(F.lit("SECOND"), time)

    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return (days * 86400 + of_day(end) - of_day(start)).cast("long")


def arrival_time(c: Column | str) -> Column:
    """Network receive time, strictly ``yyyy-MM-dd HH:mm:ss``."""
    c = _col(c)

    def sub(pos: int, length: int) -> Column:
        return F.substring(c, pos, length)

    ts = _make_ts(sub(1, 4), sub(6, 2), sub(9, 2), sub(12, 2), sub(15, 2), sub(18, 2).cast("decimal(8,6)"))
    return F.when(c.rlike(_TS_ISO), _cast_or(c, ts))


def file_month(c: Column | str) -> Column:
    """First day of the ``YYYY_MM`` month in an export file name."""
    c = _col(c)
    return F.try_make_timestamp_ntz(
        F.regexp_extract(c, _FILE_MONTH, 1).try_cast("int"),
        F.regexp_extract(c, _FILE_MONTH, 2).try_cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
    ).cast("date")


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def condition(c: Column | str) -> Column:
    """Collectors' weather note as ``dry`` or ``wet``; anything else is NULL."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin("dry", "wet"), t)


def round_half_up(c: Column | str, places: int = 1) -> Column:
    """Round an exact decimal half away from zero and store it as double."""
    return F.round(_col(c), places).cast("double")


def exact(c: Column | str, dtype: str = "decimal(38,6)") -> Column:
    """Exact decimal copy of a double that came from rounded decimal text."""
    return _col(c).cast(dtype)


def exact_mean(c: Column | str, dtype: str = AMOUNT_TYPE) -> Column:
    """Arithmetic mean summed exactly in decimal, returned as double.

    Values that came from decimal text convert back to decimal without loss,
    so the mean does not depend on the order in which partitions are added.
    A group with values of sixteen or more digits before the point is averaged
    in double.
    """
    c = _col(c)
    summed = F.try_avg(c.try_cast(dtype)).cast("double")
    return F.when(F.max(F.abs(c)) < F.lit(1e15), F.coalesce(summed, F.avg(c))).otherwise(F.avg(c))
