"""Built-in Spark expressions used across the job; no Python UDFs.

Everything here returns a :class:`~pyspark.sql.Column`, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickweave.config import DEFAULT, JobConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_event(cfg: JobConfig = DEFAULT, user="user_id", behavior="behavior_type",
                   ts="timestamp") -> Column:
    """The cleaning rule: positive user, an exact behaviour name, time within bounds.

    A null in any of the three tested columns makes the predicate null, which
    ``where`` treats as false and ``count_if`` does not count. Item and
    category ids are not tested.
    """
    return (
        (_col(user) > 0)
        & _col(behavior).isin(*cfg.behaviors)
        & _col(ts).between(cfg.min_ts, cfg.max_ts)
    )


def fixed_decimals_text(x, digits: int = 4) -> Column:
    """Text with exactly ``digits`` decimals, rounded like C's ``%.{digits}f``.

    ``format_number`` with a pattern rounds the exact binary value half-even,
    which is what ``printf`` does (1/128 as a percentage gives ``0.7812``);
    ``round`` and ``format_string`` round the decimal text half-up instead.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(x), F.lit(pattern))


def fixed_decimals(x, digits: int = 4) -> Column:
    """A double rounded to ``digits`` decimals the way Python's ``round`` does."""
    return fixed_decimals_text(x, digits).cast("double")


def percent(num, den, digits: int | None = 4) -> Column:
    """``num / den * 100`` (in that order), 0.0 when ``den`` is 0 or null.

    The guard also avoids the ANSI-mode division-by-zero error.
    """
    num, den = _col(num), _col(den)
    raw = num.cast("double") / den.cast("double") * F.lit(100.0)
    value = raw if digits is None else fixed_decimals(raw, digits)
    return F.when(den > 0, value).otherwise(F.lit(0.0))


def percent_or_null(num, den) -> Column:
    """``num / den * 100``, null when ``den`` is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(100.0))


def business_day(ts="timestamp", cfg: JobConfig = DEFAULT) -> Column:
    """Calendar date of Unix seconds in the business time zone (UTC+8).

    Pure integer arithmetic, so the session time zone plays no part.
    """
    shifted = _col(ts) + F.lit(cfg.day_offset_seconds)
    return F.date_from_unix_date(F.floor(shifted / F.lit(86400)).cast("int"))


def business_hour(ts="timestamp", cfg: JobConfig = DEFAULT) -> Column:
    """Hour of day, 0 to 23, of Unix seconds in the business time zone."""
    shifted = _col(ts) + F.lit(cfg.day_offset_seconds)
    return F.floor(F.pmod(shifted, F.lit(86400)) / F.lit(3600)).cast("int")


def slice_start(ts, width: int) -> Column:
    """Start of the ``width``-second time slice holding ``ts`` (exact integer)."""
    return _col(ts) - F.pmod(_col(ts), F.lit(width))


def epoch_seconds_to_timestamp(ts) -> Column:
    """Unix seconds as a TIMESTAMP (an instant, independent of time zone)."""
    return F.timestamp_seconds(_col(ts))
