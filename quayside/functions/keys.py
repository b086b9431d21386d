"""Derived keys for matching vessel calls across snapshots, since terminals provide no call ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import first_non_blank, non_blank

# Fields that identify a call, in priority order, mapped to their key prefixes.
IDENTITY_PREFIXES = {
    "mother_vessel": "MV_",
    "vessel_name": "VN_",
    "sun_vessel": "SV_",
    "route": "RT_",
}

# Key types that identify a vessel or voyage. Weaker keys can collide across unrelated rows.
STRONG_KEY_TYPES = ("mother_vessel", "vessel_name", "sun_vessel")


def call_identity() -> Column:
    """Return the highest-priority identifier, falling back to carrier plus counts, then counts."""
    counts = F.concat_ws(
        "_",
        *(
            F.coalesce(name, F.lit(0)).cast("string")
            for name in ("discharge", "loading")
        ),
    )
    return F.coalesce(
        *(
            F.concat(F.lit(prefix), non_blank(name))
            for name, prefix in IDENTITY_PREFIXES.items()
        ),
        F.concat(F.lit("WEAK_"), non_blank("carrier"), F.lit("_"), counts),
        F.concat(F.lit("UNKNOWN_"), counts),
    )


def gold_key() -> Column:
    """Build a key from the call identity and work date.

    The terminal is excluded so the key stays stable when a call moves between terminals.
    """
    day = F.coalesce(F.col("eta_work_date").cast("string"), F.lit("UNKNOWN_DATE"))
    return F.concat_ws("_", call_identity(), day)


def gold_key_type() -> Column:
    """Return the type of identifier that :func:`call_identity` used for the row."""
    labels = {
        **{name: name for name in IDENTITY_PREFIXES},
        "carrier": "weak_carrier_workload",
    }
    return F.coalesce(
        *(F.when(F.trim(name) != "", label) for name, label in labels.items()),
        F.lit("unknown"),
    )


def has_strong_key() -> Column:
    """Check whether an integrated row is keyed by a vessel or voyage."""
    return F.col("gold_key_type").isin(*STRONG_KEY_TYPES)


def business_key() -> Column:
    """Build a per-terminal call key from terminal, voyage numbers and work date, skipping nulls."""
    day = F.col("eta_work_date").cast("string")
    return F.concat_ws("_", "terminal_id", "mother_vessel", "sun_vessel", day)


def vessel_key() -> Column:
    """Return the terminal's voyage number, falling back to the vessel name."""
    return first_non_blank("mother_vessel", "vessel_name")


def carrier_or_unknown() -> Column:
    """Return the carrier, or ``UNKNOWN`` if it is null."""
    return F.coalesce("carrier", F.lit("UNKNOWN"))


def display_name() -> Column:
    """Return the vessel display name, falling back to "unidentified vessel (carrier)" in Korean."""
    unidentified = F.concat(F.lit("미확인 선박("), carrier_or_unknown(), F.lit(")"))
    return F.coalesce(
        first_non_blank("vessel_name", "mother_vessel", "sun_vessel"), unidentified
    )
