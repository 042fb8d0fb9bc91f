"""Column expressions: cleaning, labels, scaling, keys and seeded hashes."""

from delaykit.functions.columns import (
    FEATURE_COLUMNS, LATE_MINUTES, clean_text, count_from_text, date_origin_key,
    disruption_label, features_array, log_scale, no_null, rating_from_text,
)
from delaykit.functions.hashing import seeded_hash, seeded_unit

__all__ = [
    "FEATURE_COLUMNS", "LATE_MINUTES", "clean_text", "count_from_text", "date_origin_key",
    "disruption_label", "features_array", "log_scale", "no_null", "rating_from_text",
    "seeded_hash", "seeded_unit",
]
