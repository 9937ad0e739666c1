"""Settings shared across pipeline stages."""

from dataclasses import dataclass
from datetime import date, timedelta

# Country codes to watch by default.
DEFAULT_ACTORS = ("ISR", "IRN", "RUS", "UKR", "IND", "PAK", "CHN", "TWN")

# Prediction horizon for labels, in days.
HORIZON_DAYS = 7

# Trailing days without a label: the horizon, plus one because the last day may be incomplete.
UNLABELLED_DAYS = HORIZON_DAYS + 1

# Equality tolerance, so that floating-point summation order never affects a label.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Lookback:
    """The date range that a run processes, starting ``days`` days before ``run_date`` (inclusive).

    A single event dated far in the future would extend every pair's series to that date. Set ``days_ahead`` to
    drop events dated more than that many days after the run date.
    """

    run_date: date
    days: int = 180
    days_ahead: int | None = None

    def __post_init__(self) -> None:
        if min(self.days, self.days_ahead or 0) < 0:
            raise ValueError(f"Numbers of days can't be negative: {self}.")

    @property
    def cutoff(self) -> date:
        """The start date of the period (inclusive)."""
        return self.run_date - timedelta(self.days)

    @property
    def cutoff_text(self) -> str:
        """The cutoff date in the feed's date format."""
        return format_feed_date(self.cutoff)

    @property
    def end(self) -> date:
        """The end date of the period (inclusive)."""
        return (
            date.max
            if self.days_ahead is None
            else self.run_date + timedelta(self.days_ahead)
        )

    @property
    def end_text(self) -> str:
        """The end date in the feed's date format."""
        return format_feed_date(self.end)


def format_feed_date(day: date) -> str:
    """Format a date in the feed's ``yyyyMMdd`` format."""
    return day.isoformat().replace("-", "")
