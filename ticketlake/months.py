"""Calendar of the months available for loading. Each month is represented by its first day."""

from dataclasses import dataclass
from datetime import MAXYEAR, date


def add_months(month: date, offset: int) -> date:
    """Shift `month` by `offset` months, which may be negative, and return the first day of the resulting month."""
    year, index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, index + 1, 1)


def month_range(first: date, last: date) -> list[date]:
    """Return the months from `first` to `last`, inclusive."""
    span = (last.year - first.year) * 12 + last.month - first.month
    return [add_months(first, offset) for offset in range(span + 1)]


@dataclass(frozen=True)
class LoadCalendar:
    """The range of years covered by the lake as of `today`. Open-ended unless `last_year` is set."""

    today: date
    first_year: int = 2020
    last_year: int = MAXYEAR

    @property
    def current_month(self) -> date:
        return self.today.replace(day=1)

    def all_months(self) -> list[date]:
        """Return all covered months up to and including the current month."""
        return month_range(
            date(self.first_year, 1, 1),
            min(self.current_month, date(self.last_year, 12, 1)),
        )

    def year(self, year: int) -> list[date]:
        """Return the months of a covered year, excluding future months."""
        if not self.first_year <= year <= self.last_year:
            raise ValueError(
                f"year must be from {self.first_year} to {self.last_year}, not {year}"
            )
        return [month for month in self.all_months() if month.year == year]

    def month(self, year: int, month: int) -> date:
        """Return the given month, raising `ValueError` if it is out of range or in the future."""
        available_months = self.year(year)
        if not 1 <= month <= 12:
            raise ValueError(f"month must be from 1 to 12, not {month}")
        if month > len(available_months):
            raise ValueError(f"{year}-{month:02d} has not begun on {self.today}")
        return available_months[month - 1]


# Default calendar for the predefined queries, which fixes their as-of date.
SNAPSHOT = LoadCalendar(today=date(2026, 3, 15), last_year=2026)
