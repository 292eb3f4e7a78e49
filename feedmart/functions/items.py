"""Parsing of packed tag lists: ``item {"," item}`` with ``item = tag[:times[:merge_times]]``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_tag(text: Column) -> Column:
    """Tag text with every double quote removed, then trimmed of spaces."""
    return F.trim(F.regexp_replace(text, '"', ""))


def rounded_count(field: Column) -> Column:
    """A count field read as a number and rounded half away from zero.

    Absent (NULL) gives 1; present but not a number gives NULL.
    """
    return F.when(field.isNull(), F.lit(1)).otherwise(
        F.round(field.try_cast("double"), 0).try_cast("int"))


def truncated_count(field: Column) -> Column:
    """A count field read as a number and truncated toward zero; absent gives 1."""
    return F.when(field.isNull(), F.lit(1)).otherwise(
        field.try_cast("double").try_cast("int"))


def score_count(score: Column) -> Column:
    """A delivered score rounded half away from zero; NULL when not a number."""
    return F.round(score.try_cast("double"), 0).try_cast("int")


def pieces(kind: Column, payload: Column) -> Column:
    """The unparsed items of a payload, ready to explode; NULL for a NULL payload.

    Every ',' piece of a list is an item, so an empty piece (or an empty list) is tag ''.  Kind ``proxy`` is a list
    with stray '#', which are deleted first; kind ``single`` is one tag.
    """
    return (F.when(kind == "single", F.array(payload))
             .when(kind == "proxy", F.split(F.replace(payload, F.lit("#"), F.lit("")), ",", -1))
             .otherwise(F.split(payload, ",", -1)))


def item_fields(kind: Column, piece: Column, single_times: Column) -> dict[str, Column]:
    """Tag and counts of one exploded piece, as separate columns, so that unused ones are never computed.

    Proxy lists take both counts from field 1, truncated.
    """
    parts = F.split(piece, ":", -1)
    single, proxy = kind == "single", kind == "proxy"
    first = F.get(parts, 1)
    return {
        "tag": F.when(single, F.trim(piece)).otherwise(clean_tag(F.get(parts, 0))),
        "times": F.when(single, single_times).when(proxy, truncated_count(first)).otherwise(rounded_count(first)),
        "merge_times": F.when(single, F.lit(1)).when(proxy, truncated_count(first))
                        .otherwise(rounded_count(F.get(parts, 2))),
    }


def before_first(text: Column, sep: str) -> Column:
    """Text before the first ``sep`` (all of it when absent); NULL stays NULL."""
    return F.substring_index(text, sep, 1)
