"""Device payload parsing: ``tags#plat$duid[#device_info][#ifid]``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Encoded device ids shift every lower-case letter down 49 code points (a-j become
# 0-9, k-z become ':' to 'I') and write digits' upper-case letters as themselves.
_ENCODED = string.ascii_lowercase + string.ascii_uppercase
_DECODED = "".join(chr(ord(c) - 49) for c in string.ascii_lowercase) + string.ascii_lowercase


def decode_device_id(col: Column) -> Column:
    """Undo the letter shift; upper-case letters become lower case, NULL becomes ''."""
    return F.coalesce(F.translate(col, _ENCODED, _DECODED), F.lit(""))


def strip_trailing_empty(parts: Column) -> Column:
    """Drop empty strings at the end of a split result (as a JVM split does)."""
    rev = F.reverse(parts)
    idx = F.array_position(F.transform(rev, lambda p: p != F.lit("")), F.lit(True))
    return F.when(idx == 0, F.array().cast("array<string>")).otherwise(
        F.reverse(F.slice(rev, F.greatest(idx, F.lit(1)).cast("int"), F.size(rev))))


def _after_dollar(piece: Column) -> Column:
    pos = F.instr(piece, "$")
    return F.when(pos > 0, F.substring(piece, pos + 1, 1 << 30)).otherwise(F.lit(""))


def device_info(segment: Column) -> Column:
    """(brand, market_name, os_type) from ``b$brand,n$model,v$os``.

    Exactly three comma pieces are needed once trailing empty pieces are
    dropped; otherwise all three values are ''.  Each value is the text after
    the piece's first '$', or ''.
    """
    pieces = strip_trailing_empty(F.split(segment, ",", -1))
    ok = F.coalesce(F.size(pieces) == 3, F.lit(False))
    return F.struct(*[F.when(ok, _after_dollar(F.get(pieces, i))).otherwise(F.lit("")).alias(n)
                      for i, n in enumerate(("brand", "market_name", "os_type"))])
