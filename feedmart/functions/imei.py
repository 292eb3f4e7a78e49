"""Device-number check digits (Luhn), computed with array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def luhn_check_digit(digits14: Column) -> Column:
    """Check digit of a 14-digit text: every second digit from the left, starting
    with the second, is doubled; digits of products are summed."""
    def term(i):
        d = F.substring(digits14, i, 1).cast("int")
        doubled = d * 2
        return F.when(i % 2 == 0, F.floor(doubled / 10) + doubled % 10).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), F.lit(14)), F.lit(0).cast("bigint"),
                        lambda acc, i: acc + term(i))
    return ((F.lit(10) - total % 10) % 10).cast("string")


def complete_imei(candidate: Column) -> tuple[Column, Column]:
    """(valid, imei15) of a candidate: whitespace removed, 14 ASCII digits needed."""
    cleaned = F.regexp_replace(candidate, "\\s", "")
    valid = F.coalesce(cleaned.rlike("^[0-9]{14}$"), F.lit(False))
    return valid, F.when(valid, F.concat(cleaned, luhn_check_digit(cleaned)))
