"""SQL window clauses partitioned by pair and ordered by date.

All clauses share the same partitioning and ordering, so any combination needs only one shuffle and one sort.
Each pair has one row per day regardless of event volume, so high-volume pairs don't cause partition skew.
"""

_PAIR_WINDOW_SPEC = "PARTITION BY pair_id ORDER BY event_date"

ORDERED_WINDOW = f"OVER ({_PAIR_WINDOW_SPEC})"
UNBOUNDED_WINDOW = f"OVER ({_PAIR_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def trailing_window(days: int) -> str:
    """Return a window clause over the last ``days`` rows, including the current row."""
    return (
        f"OVER ({_PAIR_WINDOW_SPEC} ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    )


def forward_window(days: int) -> str:
    """Return a window clause over the next ``days`` rows, excluding the current row."""
    return f"OVER ({_PAIR_WINDOW_SPEC} ROWS BETWEEN 1 FOLLOWING AND {days} FOLLOWING)"


def expanding_window(lag_days: int = 0) -> str:
    """Return a window clause from the pair's first row through ``lag_days`` rows before the current row."""
    return f"OVER ({_PAIR_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING)"
