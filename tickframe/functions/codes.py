"""Mappings between venue codes and the normalized names used in tables."""

from __future__ import annotations

from collections.abc import Mapping

# Map both aliases of each side to its normalized name and FIX code.
SIDE_NAMES = {"buy": "buy", "bid": "buy", "sell": "sell", "ask": "sell"}
SIDE_CODES = {"buy": 1, "bid": 1, "sell": 2, "ask": 2}
UNKNOWN_SIDE_CODE = -1

# Direction labels for the sign of a position or signal.
SIGN_LABELS = {1: "buy", -1: "sell", 0: "flat"}


def translate(value: str, mapping: Mapping[str | int, str | int]) -> str:
    """Look up a value in a small constant mapping, returning null for unmapped values."""
    branches = " ".join(
        f"WHEN {code!r} THEN {name!r}" for code, name in mapping.items()
    )
    return f"CASE {value} {branches} END"


def side_name(side: str) -> str:
    """Normalize a venue's side name to ``buy`` or ``sell``."""
    return translate(side, SIDE_NAMES)


def side_code(side: str) -> str:
    """Return 1 for the buy side, 2 for the sell side and -1 otherwise."""
    return f"coalesce({translate(side, SIDE_CODES)}, {UNKNOWN_SIDE_CODE})"


def sign_label(value: str) -> str:
    """Return ``buy``, ``sell`` or ``flat`` for a positive, negative or zero value."""
    return translate(f"int(sign({value}))", SIGN_LABELS)


def signed_amount(amount: str, side: str) -> str:
    """Return the amount unchanged for a buy and negated for any other side."""
    return f"IF({side} = 'buy', {amount}, -({amount}))"
