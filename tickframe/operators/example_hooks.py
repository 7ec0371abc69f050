"""Example strategy, indicator and analyzer implementations to copy and adapt."""

from __future__ import annotations

import math
from dataclasses import dataclass

from tickframe.operators.hooks import Analyzer, Indicator, Report, Strategy


@dataclass
class QueuePressure(Strategy):
    """Generates a directional signal from the size imbalance at the best bid and ask.

    Reports the ``signal`` (1, 0 or -1) when it changes, and the ``bar_return`` of every closed bar.
    """

    threshold: float = 0.7
    signal: int = 0

    def on_bbo_update(self, event) -> Report:
        total_size = event.bid_size + event.ask_size
        signal = (event.bid_size > self.threshold * total_size) - (
            event.ask_size > self.threshold * total_size
        )
        changed, self.signal = signal != self.signal, signal
        return {"signal": signal} if changed else None

    on_spread_update = on_book_snapshot = on_bbo_update

    def on_rollover(self, bar: dict) -> Report:
        return {"bar_return": bar["close"] / bar["open"] - 1} if bar["open"] else None


@dataclass
class CloseStreak(Indicator):
    """Counts consecutive rising closes (positive) or falling closes (negative)."""

    close: float | None = None
    streak: int = 0

    def next(self, bar) -> Report:
        if self.close is None or bar.close == self.close:
            self.streak = 0
        elif bar.close > self.close:
            self.streak = max(self.streak, 0) + 1
        else:
            self.streak = min(self.streak, 0) - 1
        self.close = bar.close
        return {"streak": self.streak}


@dataclass
class MaxDrawdown(Analyzer):
    """Computes the largest peak-to-trough decline in the closing price."""

    highest: float = -math.inf
    lowest: float = math.inf
    fall: float = 0.0

    def update(self, bar) -> None:
        self.merge(MaxDrawdown(bar.close, bar.close))

    def merge(self, other: MaxDrawdown) -> None:
        self.fall = max(self.fall, other.fall, self.highest - other.lowest)
        self.highest, self.lowest = max(self.highest, other.highest), min(
            self.lowest, other.lowest
        )

    def result(self) -> Report:
        return {"deepest_fall": self.fall}
