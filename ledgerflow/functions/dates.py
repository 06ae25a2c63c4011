"""Month-day-year date text.

Loan files write start dates as ``M-d-yyyy``, padded or not. A text is a date when it has a one
or two digit month and day and a four-digit year and nothing else. Out-of-calendar parts roll
over the way a lenient calendar does: the date is 1 January of the year, plus ``month - 1``
months, plus ``day - 1`` days, so ``2-30-2015`` is 2 March 2015 and ``13-1-2001`` is
1 January 2002.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_BODY = r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"
MDY_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"


def mdy_date(text: Column) -> Column:
    """The date written by ``text`` as ``M-d-yyyy`` (with roll-over), or null."""
    return F.when(text.rlike(MDY_PATTERN), mdy_parts_date(text))


def mdy_parts_date(text: Column) -> Column:
    """The rolled-over date of text already known to match ``M-d-yyyy``."""
    month = F.split_part(text, F.lit("-"), F.lit(1)).cast("int")
    day = F.split_part(text, F.lit("-"), F.lit(2)).cast("int")
    year = F.split_part(text, F.lit("-"), F.lit(3)).cast("int")
    return F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)


def mdy_text(date: Column) -> Column:
    """A date as zero-padded ``MM-dd-yyyy`` text, the export form of due dates."""
    return F.date_format(date, "MM-dd-yyyy")


def mdy_texts(dates: pa.Array) -> pa.Array:
    """:func:`mdy_text` for Arrow columns inside tasks; each distinct date is formatted once."""
    found = dates.dictionary_encode()
    parts = (str(day).rsplit("-", 2) for day in found.dictionary.to_numpy(zero_copy_only=False).astype("datetime64[D]"))
    # Years of more than four digits have a sign, as in Spark's own format.
    texts = [f"{month}-{day}-{'+' * (len(year) > 4)}{year}" for year, month, day in parts]
    return pa.array(texts, pa.string()).take(found.indices)


def mdy_dates(texts: pa.Array) -> pa.Array:
    """The dates that :func:`mdy_texts` wrote."""
    found = texts.dictionary_encode()
    parts = (text.split("-") for text in found.dictionary.to_pylist())
    days = np.array([f"{year.lstrip('+')}-{month}-{day}" for month, day, year in parts], "datetime64[D]")
    return pa.array(days.astype(np.int32), pa.int32()).cast(pa.date32()).take(found.indices)
