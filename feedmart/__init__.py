"""Spark-native processing of carrier device-tag feeds.

Carriers deliver daily files that say "this hashed device id hit these tags this
many times".  This package lands those files, normalises sixteen feed dialects,
resolves device ids against versioned id mappings, expands packed tag lists into
a tag-hit fact table and derives billing, volume, freshness and audit reports
from it.  Every operator is a function from DataFrames to a DataFrame, so a whole
job is one Catalyst plan that Spark optimises and distributes.
"""

__all__ = ["session", "profiles"]
