"""Day-first date text (``d/M/yyyy``) as column expressions.

Two readings are offered:

* lenient: the date is January 1 of the year, plus month - 1 months, plus
  day - 1 days, so ``31/02/2022`` rolls over to 2022-03-03 and ``12/13/2010``
  to 2011-01-12, the way a lenient calendar parser behaves (results before
  year 1 or after 9999 are null);
* strict: only dates that exist in the calendar.

Any text after the date (a time of day) is ignored by both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d/M/yyyy at the start of the text: day and month of one or two digits, and
# any year but 0000.
DAY_FIRST_PREFIX = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
DAY_FIRST_EXACT = DAY_FIRST_PREFIX + r"$"

# Dates outside this range (a roll-over before year 1 or past year 9999) are
# treated as unreadable: few systems can store them.
FIRST_DAY = "0001-01-01"
LAST_DAY = "9999-12-31"


def _real_day(c: Column, pattern: str) -> Column:
    """The calendar day that the text names, null when there is none; one match and one parse."""
    return F.try_to_date(F.regexp_extract(c, pattern, 0), "d/M/yyyy")


def _rolled_over(c: Column, pattern: str) -> Column:
    """A day or month beyond the calendar counted on from the start of the year."""
    day, month, year = (F.regexp_extract(c, pattern, i).try_cast("int") for i in (1, 2, 3))
    start = F.make_date(year, F.lit(1), F.lit(1))
    return F.date_add(F.add_months(start, month - 1), day - 1)


def day_first_lenient(c: Column | str, exact: bool = False) -> Column:
    """Lenient day-first date; null when the text does not start with d/M/yyyy.

    With ``exact=True`` the whole text must be the date.  Only texts that name
    no real day are taken apart.
    """
    text = F.col(c) if isinstance(c, str) else c
    pattern = DAY_FIRST_EXACT if exact else DAY_FIRST_PREFIX
    kept = F.filter(F.array(_rolled_over(text, pattern)), lambda d: d.between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
    return F.coalesce(_real_day(text, pattern), F.get(kept, F.lit(0)))


def day_first_strict(c: Column | str) -> Column:
    """Day-first date only when it names a real calendar day, else null."""
    return _real_day(F.col(c) if isinstance(c, str) else c, DAY_FIRST_PREFIX)


def day_first_is_valid(c: Column | str) -> Column:
    """True when the text starts with d/M/yyyy naming a real calendar day."""
    return day_first_strict(c).isNotNull()
