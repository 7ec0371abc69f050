"""Metrics for order book snapshots in wide format: ``bidprice0``, ``bidsize0``, ``askprice0`` and so on."""

from __future__ import annotations

import re
from collections.abc import Sequence

from tickframe.functions.numbers import known, or_zero, round_price

SIDES = ("bid", "ask")

SPREAD = known("askprice0 - bidprice0")
MIDPRICE = known("(askprice0 + bidprice0) / 2")
BBO_IMBALANCE = known("try_divide(bidsize0, bidsize0 + asksize0)")


def get_book_depth(columns: Sequence[str]) -> int:
    """Infer the number of price levels per side from the column names."""
    return sum(
        1 for name in columns if re.fullmatch(r"bidprice\d+", name, re.IGNORECASE)
    )


def side_volume(side: str, depth: int) -> str:
    """Sum the sizes across the levels on one side of the book."""
    sizes = (or_zero(f"{side}size{level}") for level in range(depth))
    return f"({' + '.join(sizes)})"


def book_imbalance(depth: int) -> str:
    """Return bid volume as a fraction of total volume across all levels, from 0 to 1."""
    bid_volume, ask_volume = (side_volume(side, depth) for side in SIDES)
    return f"try_divide({bid_volume}, {bid_volume} + {ask_volume})"


def clamped_spread(bid: str, ask: str) -> str:
    """Return the spread used by strategies: rounded to remove float error, and 0 for a locked or crossed book."""
    return f"greatest({round_price(f'{ask} - {bid}')}, 0D)"
