"""Safe parsing of dates and times kept as text, and calendar labels.

Junk text (``n/a``, ``0000-00-00``, ``2019-02-30``, ``31/12/2019``) becomes
null instead of failing the job under ANSI mode. Times are built as
``timestamp_ntz`` directly from their parts, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.functions.predicates import col

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# The request collection's two text layouts: 'yyyy-MM-dd HH:mm:ss' and the
# older 'yyyy-MM-ddTHH:mm:ss.SSS'.
PLAIN_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_MILLIS_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def parse_iso_date(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when missing, blank or not a calendar date."""
    text = col(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def date_text_problem(c: str | Column) -> Column:
    """Why a date text is unusable: 'null', 'blank', 'invalid'; null when it is a valid date."""
    text = col(c)
    return (F.when(text.isNull(), F.lit("null"))
            .when(text.rlike(r"^\s*$"), F.lit("blank"))
            .when(parse_iso_date(text).isNull(), F.lit("invalid")))


def parse_text_time(c: str | Column) -> Column:
    """A request time text as ``timestamp_ntz``; null when unreadable."""
    text = col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = F.when(text.rlike(ISO_MILLIS_TIME), F.substring(text, 18, 6)) \
        .otherwise(F.substring(text, 18, 2)).cast("decimal(8,6)")
    return F.when(
        text.rlike(PLAIN_TIME) | text.rlike(ISO_MILLIS_TIME),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                 part(15, 2), seconds),
    )


def format_text_time(c: str | Column) -> Column:
    """A ``timestamp_ntz`` as the collection's text layout ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


def date_at_midnight(c: str | Column) -> Column:
    """A date as the ``timestamp_ntz`` of its midnight."""
    return col(c).cast("timestamp_ntz")


def month_label(c: str | Column) -> Column:
    """``yyyy-MM`` of a time or date."""
    return F.date_format(col(c), "yyyy-MM")


def month_start(c: str | Column) -> Column:
    """First day of the month of a time or date, as a date."""
    return F.trunc(col(c).cast("date"), "month")


def hour_start(c: str | Column) -> Column:
    """The whole clock hour containing a ``timestamp_ntz``."""
    ts = col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
