"""Strike counting: the n-th strike within a window triggers a penalty and resets the count.

Each penalty depends on the previous one, so this is a sequential fold. Its state, the active strikes, is always the
last few strikes before the current one. Each slice of a hot key's history can therefore be summarized independently
for every possible initial state. Chaining the summaries then gives each slice its actual initial state.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from meterflow.operators.primitives.folds import fold_in_order
from meterflow.operators.primitives.ordered import SLICE, Slicing


@dataclass(frozen=True)
class StrikeRule:
    """A rule that triggers a penalty at `limit` strikes within `window` microseconds.

    Strikes with the same timestamp as a penalty do not count toward the next one. A `trailing` window looks back from
    each strike. Otherwise the window starts at the first strike, and all its strikes expire when it ends.
    """

    limit: int
    window: int
    trailing: bool

    def summarize(
        self, rows: Iterator[tuple[int]]
    ) -> Iterator[tuple[list[int], list[list[int]] | None]]:
        """Yield a slice's leading strikes, and its final state for each possible number of them left active."""
        head: list[int] = []
        counters: list[_StrikeCounter] = []
        for (timestamp,), tied_rows in groupby(rows):
            # More than `limit` strikes at one timestamp produce the same state as exactly `limit`.
            timestamps = [timestamp for _ in islice(tied_rows, self.limit)]
            if len(head) < self.limit:
                head += timestamps
                continue
            counters = counters or [
                _StrikeCounter(self, head[len(head) - count :])
                for count in range(self.limit)
            ]
            for counter in counters:
                counter.add_all(timestamps)
        yield head, [list(counter.counting) for counter in counters] or None

    def chain(self, summaries: Iterator[tuple]) -> Iterator[tuple[int, list[int]]]:
        """Yield the initial state of each of a key's slices."""
        active_strikes: list[int] = []
        for slice_id, head, final_states in summaries:
            yield slice_id, active_strikes
            counter = _StrikeCounter(self, active_strikes)
            counter.add_all(head)
            active_strikes = (
                final_states[len(counter.counting)]
                if final_states
                else list(counter.counting)
            )

    def count(self, rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        """Yield each strike in a slice with its running count."""
        counter = None
        for strike_id, timestamp, initial_state in rows:
            counter = counter or _StrikeCounter(self, initial_state or ())
            yield strike_id, timestamp, counter.add(timestamp)


class _StrikeCounter:
    """Tracks the timestamps of one key's strikes that count toward the next penalty."""

    def __init__(self, rule: StrikeRule, active_strikes: Iterable[int]):
        self.rule = rule
        self.counting = deque(active_strikes)
        self.penalized_at = None

    def add(self, timestamp: int) -> int:
        if self.rule.trailing:
            while self.counting and self.counting[0] < timestamp - self.rule.window:
                self.counting.popleft()
        elif self.counting and self.counting[0] + self.rule.window <= timestamp:
            self.counting.clear()
        count = len(self.counting) + 1
        if count >= self.rule.limit:
            self.counting.clear()
            self.penalized_at = timestamp
        elif timestamp != self.penalized_at:
            self.counting.append(timestamp)
        return count

    def add_all(self, timestamps: Iterable[int]) -> None:
        for timestamp in timestamps:
            self.add(timestamp)


def count_strikes(strikes: DataFrame, key: str, rule: StrikeRule) -> DataFrame:
    """Return each strike (`id`, a non-null key, `created_at`) with its running count `strikes` and `is_penalized`."""
    group_keys = [key, SLICE]
    strike_times = strikes.selectExpr("id", key, "unix_micros(created_at) AS at")
    slicing = Slicing.of(strike_times, [key], ["at"])
    if slicing.cuts:
        summary_schema = "head array<bigint>, final_states array<array<bigint>>"
        summaries = fold_in_order(
            slicing.straddling(strike_times),
            group_keys,
            ["at"],
            rule.summarize,
            ["at"],
            summary_schema,
        )
        state_schema = f"{SLICE} int, entered_with array<bigint>"
        initial_states = fold_in_order(
            summaries,
            [key],
            [SLICE],
            rule.chain,
            [SLICE, "head", "final_states"],
            state_schema,
        )
        # Safe to broadcast: at most two states per slice boundary, each with fewer than `limit` timestamps.
        sliced = slicing.sliced(strike_times).join(
            broadcast(initial_states), group_keys, "left"
        )
    else:
        sliced = slicing.sliced(strike_times).selectExpr(
            "*", "NULL::array<bigint> AS entered_with"
        )
    output_schema = "id bigint, at bigint, strikes int"
    counts = fold_in_order(
        sliced,
        group_keys,
        ["at", "id"],
        rule.count,
        ["id", "at", "entered_with"],
        output_schema,
    )
    return counts.selectExpr(
        "id",
        key,
        "timestamp_micros(at) AS created_at",
        "strikes",
        f"strikes >= {int(rule.limit)} AS is_penalized",
    )
