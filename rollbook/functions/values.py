"""Column expressions for cleaning and typing record values.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; nothing evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that uploads treat as a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None")

# Date texts accepted by uploads, adds and feeds, tried in this order; the
# first pattern that fits the whole text wins and any time part is dropped.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy/M/d", "M/d/yyyy")

# Plain decimal text: optional minus, digits, optional fraction, no spaces.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Excel stores dates as day counts from this day.
EXCEL_EPOCH = "1899-12-30"
# Day counts that fall in the years 1 to 9999.
EXCEL_DAYS = (-693_593, 2_958_465)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str) -> Column:
    """NULL for the missing-value tokens, the text unchanged otherwise."""
    c = col_(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def parse_date_text(c: Column | str) -> Column:
    """First of ``DATE_FORMATS`` that fits the whole text, else NULL."""
    c = col_(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in DATE_FORMATS])


def strict_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a real date, else NULL."""
    return F.try_to_date(col_(c), "yyyy-MM-dd")


def grid_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` optionally followed by ``T00:00:00``, else NULL."""
    c = col_(c)
    return F.coalesce(
        F.try_to_date(c, "yyyy-MM-dd"),
        F.when(c.endswith("T00:00:00"), F.try_to_date(F.substring_index(c, "T", 1), "yyyy-MM-dd")),
    )


def is_plain_decimal(c: Column | str) -> Column:
    return col_(c).rlike(PLAIN_DECIMAL)


def excel_serial_to_date(c: Column | str) -> Column:
    """A spreadsheet date number as a date; NULL unless the text is a plain number of a day in the years 1 to 9999."""
    c = col_(c)
    days = F.floor(c.try_cast("double"))
    known = is_plain_decimal(c) & days.between(*EXCEL_DAYS)
    return F.when(known, F.date_add(F.lit(EXCEL_EPOCH).cast("date"), days.try_cast("int")))


def key_number(c: Column | str, prefix: str) -> Column:
    """Digits right after the prefix letter, any tail ignored: ``S12abc`` gives 12.

    Lower-case or padded keys (``s5``, `` S5``) and keys without digits give NULL.
    """
    digits = F.regexp_extract(col_(c), f"^{prefix}([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def format_key(prefix: str, n: Column | str) -> Column:
    """Prefix plus the number padded to at least three digits; NULL stays NULL.

    ``lpad`` alone would cut longer numbers, so the width is at least the
    number's own length: 7 gives ``S007`` and 1000 gives ``S1000``.
    """
    digits = col_(n).cast("decimal(38,0)").cast("string")
    padded = F.lpad(digits, F.greatest(F.lit(3), F.length(digits)), "0")
    return F.when(digits.isNotNull(), F.concat(F.lit(prefix), padded))


def is_well_formed_key(c: Column | str, prefix: str) -> Column:
    """The whole text is the prefix letter followed by one or more ASCII digits."""
    return F.coalesce(col_(c).rlike(f"^{prefix}[0-9]+\\z"), F.lit(False))


def score_text(c: Column | str) -> Column:
    """Decimal text of a score with at least one fraction digit (``85.0``, ``NaN``)."""
    c = col_(c)
    return F.when(c.isNull(), None).when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))


def usable_score(c: Column | str) -> Column:
    """The score when it is a number, NULL for NULL and NaN."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def repaired_phone(c: Column | str) -> Column:
    """Undo text damage from type guessing on a phone number.

    ``nan``, ``NaN``, ``None`` and blank text become NULL; digits followed by
    exactly ``.0`` lose the ``.0``. Lost leading zeros cannot be recovered.
    """
    c = col_(c)
    return (
        F.when(c.isNull(), None)
        .when(c.isin("nan", "NaN", "None") | c.rlike(r"^\s*$"), F.lit(None).cast("string"))
        .when(c.rlike(r"^[0-9]+\.0\z"), F.regexp_replace(c, r"\.0\z", ""))
        .otherwise(c)
    )
