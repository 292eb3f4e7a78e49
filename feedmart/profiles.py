"""Per-source settings as data: feed dialect, billing and delivery expectations.

A source is a carrier feed.  Everything that differs between carriers lives in
one frozen profile, so operators take a profile instead of branching on names.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Raw layouts and the table each one lands in.
PLAIN, SCORED, UNSCORED, PACKED, STAT = "plain", "scored", "unscored", "packed", "stat"
LAYOUT_TABLES = {PLAIN: "tag_feed", SCORED: "scored_feed", UNSCORED: "unscored_feed",
                 PACKED: "packed_feed", STAT: "stat_feed"}

# Their columns besides the partition key, and those of the scored feed's tag dictionaries; all text.
LANDED_COLUMNS = {
    "tag_feed": ["id", "tag", "tag_limit_version"],
    "scored_feed": ["id", "tag", "score"],
    "unscored_feed": ["id", "tag"],
    "packed_feed": ["data"],
    "stat_feed": ["id", "tag", "tag_limit_version"],
    "tag_dictionary": ["tag", "tag_new"],
}

# Partition key of every raw and result table.
K = ["load_day", "source", "model_type", "day"]

# Price per billed unit, by billed source name (currency units per tag hit or device).
PRICES = {
    "unicom": "0.0024",
    "henan_mobile": "0.007",
    "hebei_mobile": "0.006",
    "shandong_mobile": "0.007",
    "jiangsu_mobile": "0.005",
    "guangdong_mobile": "0.015",
    "guangdong_mobile_new": "0.007",
    "sichuan_mobile": "0.004",
    "anhui_mobile": "0.006",
    "tianjin_mobile": "0.006",
    "zhejiang_mobile": "0.01",
    "telecom": "0.0012",
    "unicom_proxy": "0.004",
    "jiangsu_mobile_new": "0.007",
    "guangdong_mobile_proxy": "0.01",
}

# Sources billed per distinct device per business line instead of per tag hit.
PER_DEVICE_LINE_COST = ("unicom", "henan_mobile", "hebei_mobile")

# Models left out of billing, by source.
BILLING_EXCLUDED_MODELS = {
    "unicom": ("timewindow",),
    "henan_mobile": ("timewindow",),
    "hebei_mobile": ("timewindow",),
    "guangdong_mobile_new": ("common", "dns_common"),
}

# Models the retired-tag audit skips, by source.
AUDIT_SKIPPED_MODELS = {
    "unicom": ("timewindow",),
    "henan_mobile": ("timewindow",),
    "hebei_mobile": ("timewindow",),
    "shandong_mobile": ("timewindow",),
}

# Normal distance in days from data day to load day; any other source: 0.
DAY_OFFSETS = {
    "unicom": 1, "henan_mobile": 1, "shandong_mobile": 1, "anhui_mobile": 1, "zhejiang_mobile": 1,
    "hebei_mobile": 2, "tianjin_mobile": 2, "telecom": 2,
}

# Hours after which a source that has not delivered is reported; any other source: 30.
DELIVERY_DELAY_HOURS = {
    "hebei_mobile": 24, "telecom": 24,
    "unicom": 18, "henan_mobile": 18, "shandong_mobile": 18, "jiangsu_mobile": 18,
    "guangdong_mobile": 18, "sichuan_mobile": 18, "anhui_mobile": 18, "tianjin_mobile": 18,
    "zhejiang_mobile": 18,
}
DEFAULT_DELIVERY_DELAY_HOURS = 30

# Plain sources whose raw id is trimmed and whose whole tag column is the tag list.
PROXY_SOURCES = ("unicom_proxy", "guangdong_mobile_proxy", "jiangsu_mobile_new")

# Plain sources that deliver a tag_limit_version worth keeping.
VERSIONED_SOURCES = ("unicom", "henan_mobile")

# Raw source -> source name written to results.
RESULT_SOURCE_ALIASES = {"guangdong_mobile_new": "guangdong_mobile"}

# Raw source -> source whose id mapping resolves it.
MAPPING_SOURCE_ALIASES = {
    "guangdong_mobile_new": "guangdong_mobile",
    "guangdong_mobile_proxy": "guangdong_mobile",
    "jiangsu_mobile_new": "jiangsu_mobile",
    "unicom_proxy": "unicom",
    "telecom_timewindow": "telecom",
}

# Sources whose device payload ids are letter-shifted and must be decoded.
ENCODED_DEVICE_SOURCES = ("unicom", "henan_mobile")

# Layout of every known source.
SOURCE_LAYOUTS = {
    "unicom": PLAIN, "henan_mobile": PLAIN, "anhui_mobile": PLAIN, "jiangsu_mobile": PLAIN,
    "zhejiang_mobile": PLAIN, "tianjin_mobile": PLAIN, "guangdong_mobile_new": PLAIN,
    "guangdong_mobile_proxy": PLAIN, "jiangsu_mobile_new": PLAIN, "unicom_proxy": PLAIN,
    "shandong_mobile": SCORED,
    "telecom": UNSCORED, "telecom_timewindow": UNSCORED,
    "guangdong_mobile": PACKED, "hebei_mobile": PACKED, "sichuan_mobile": PACKED,
}
PACKED_SOURCES = ("guangdong_mobile", "hebei_mobile", "sichuan_mobile")
UNSCORED_SOURCES = ("telecom", "telecom_timewindow")

# Keys of the scored feed: the carrier's, and the one the id mapping uses.
SCORED_FEED_KEY, SCORED_FEED_IV = "sd-feed-key-2024", "sd-feed-iv-00001"
MAPPING_KEY, MAPPING_IV = "map-key-00000001", "map-iv-000000001"


@dataclass(frozen=True)
class SourceProfile:
    """Everything that distinguishes one carrier feed."""

    name: str
    layout: str
    result_source: str
    mapping_source: str
    price: Decimal | None
    per_device_line_cost: bool
    billing_excluded: tuple = field(default_factory=tuple)
    audit_skipped: tuple = field(default_factory=tuple)
    day_offset: int = 0
    delivery_delay_hours: int = DEFAULT_DELIVERY_DELAY_HOURS

    @property
    def table(self) -> str:
        return LAYOUT_TABLES[self.layout]

    def require_price(self) -> Decimal:
        if self.price is None:
            raise ValueError(f"source {self.name!r} has no price; it cannot be billed")
        return self.price


def profile(source: str) -> SourceProfile:
    """The profile of a source; unknown sources are an error."""
    if source not in SOURCE_LAYOUTS:
        raise ValueError(f"unknown source {source!r}")
    price = PRICES.get(source)
    return SourceProfile(
        name=source,
        layout=SOURCE_LAYOUTS[source],
        result_source=RESULT_SOURCE_ALIASES.get(source, source),
        mapping_source=MAPPING_SOURCE_ALIASES.get(source, source),
        price=Decimal(price) if price is not None else None,
        per_device_line_cost=source in PER_DEVICE_LINE_COST,
        billing_excluded=BILLING_EXCLUDED_MODELS.get(source, ()),
        audit_skipped=AUDIT_SKIPPED_MODELS.get(source, ()),
        day_offset=DAY_OFFSETS.get(source, 0),
        delivery_delay_hours=DELIVERY_DELAY_HOURS.get(source, DEFAULT_DELIVERY_DELAY_HOURS),
    )


def sources_of(layout: str) -> list[str]:
    return [s for s, lay in SOURCE_LAYOUTS.items() if lay == layout]
