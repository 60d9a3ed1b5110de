"""Column expressions built from Spark's built-in functions (JVM side, codegen)."""

from tidemark.functions.dates import (
    elapsed_days,
    month_floor,
    quarter_label,
    quarter_start,
)
from tidemark.functions.harmonics import harmonic_names, harmonic_terms
from tidemark.functions.channels import CHANNEL_RULES, LUMPED_CHANNELS, classify_channel, lump_channel

__all__ = [
    "elapsed_days",
    "month_floor",
    "quarter_label",
    "quarter_start",
    "harmonic_names",
    "harmonic_terms",
    "CHANNEL_RULES",
    "LUMPED_CHANNELS",
    "classify_channel",
    "lump_channel",
]
