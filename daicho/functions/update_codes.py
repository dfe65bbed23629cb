"""Labels for the publisher's status and reason codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at

UNKNOWN = "unknown"

# The documented values of the feed's update_status and update_reason columns.
STATUS_LABELS = {"0": "unchanged", "1": "changed", "2": "abolished"}
REASON_LABELS = {
    "0": "unchanged",
    "1": "municipal_reorganisation",
    "2": "residential_addressing",
    "3": "land_readjustment",
    "4": "postal_district_adjustment",
    "5": "correction",
    "6": "abolished",
}
MUNICIPAL_REORGANISATION = "1"


def code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label by exact match, defaulting to ``unknown``."""
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return coalesce(try_element_at(label_map, code), lit(UNKNOWN))
