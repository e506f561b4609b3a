"""Epidemiological periods, and calendar months independent of the session time zone."""

from dataclasses import dataclass, replace
from typing import Self

# Default study period.
FIRST_YEAR = 2016
LAST_YEAR = 2022
STUDY_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)
WEEKS_PER_YEAR = 52
LAST_WEEK_OF_FIRST_HALF = 26

# Years with a different reporting regime.
PANDEMIC_YEARS = (2020, 2022)
REFORM_YEAR = 2022


@dataclass(frozen=True)
class StudyConfig:
    """The year range covered by the panels, and the years used for model validation and testing."""

    last_year: int = LAST_YEAR
    validation_year: int = LAST_YEAR - 1
    test_year: int = LAST_YEAR
    first_year: int = FIRST_YEAR

    def __post_init__(self) -> None:
        if (
            not self.first_year
            < self.validation_year
            < self.test_year
            <= self.last_year
        ):
            raise ValueError(
                f"a study needs a training, a validation and a test year in that order, unlike {self}"
            )

    @classmethod
    def ending(
        cls,
        last_year: int,
        validation_year: int | None = None,
        test_year: int | None = None,
        first_year: int = FIRST_YEAR,
    ) -> Self:
        """Create a config that by default tests on ``last_year`` and validates on the year before the test year."""
        test_year = test_year or last_year
        return cls(last_year, validation_year or test_year - 1, test_year, first_year)

    def moved(
        self, first_year: int | None = None, last_year: int | None = None
    ) -> Self:
        """Return a copy with the given year bounds. The validation and test years reset only if the last year changes."""
        first_year = first_year or self.first_year
        if last_year in (None, self.last_year):
            return replace(self, first_year=first_year)
        return self.ending(last_year, first_year=first_year)

    @property
    def years(self) -> range:
        """All years of the study."""
        return range(self.first_year, self.last_year + 1)

    def split_of(self, year: str) -> str:
        """Return SQL mapping a year to its split: 'train' (before the validation year), 'validation', 'test' or null."""
        return (
            f"CASE WHEN {year} < {self.validation_year} THEN 'train' WHEN {year} = {self.validation_year} "
            f"THEN 'validation' WHEN {year} = {self.test_year} THEN 'test' END"
        )


def is_study_year(year: str, years: range = STUDY_YEARS) -> str:
    """Check whether a year is within the study period."""
    return f"({year} BETWEEN {years[0]} AND {years[-1]})"


def study_years_array(years: range) -> str:
    """Return the study years as a SQL array."""
    return f"sequence({years[0]}, {years[-1]})"


def week_to_half_year(week: str) -> str:
    """Map a week to its half-year (1 or 2). A null week maps to 2."""
    return f"IF({week} <= {LAST_WEEK_OF_FIRST_HALF}, 1, 2)"


def _cap_period(period: str, max_period: int) -> str:
    """Cap ``period`` at ``max_period``. Unlike ``least``, this preserves nulls."""
    return f"IF({period} > {max_period}, {max_period}, {period})"


def week_to_quarter(week: str, clamp: bool = False) -> str:
    """Map a week to its 13-week quarter. Week 53 maps to quarter 5, or to 4 if ``clamp`` is set."""
    quarter = f"ceil({week} / 13D)"
    return _cap_period(quarter, 4) if clamp else quarter


def week_to_month(week: str, clamp: bool = False) -> str:
    """Map a week to its 4.33-week month. Weeks 52 and 53 map to month 13, or to 12 if ``clamp`` is set."""
    month = f"ceil({week} * 100 / 433D)"
    return _cap_period(month, 12) if clamp else month


def regime_flags(year: str) -> dict[str, str]:
    """Return expressions for the 0/1 indicator columns ``pandemic`` and ``reform``."""
    start_year, end_year = PANDEMIC_YEARS
    return {
        "pandemic": f"int({year} BETWEEN {start_year} AND {end_year})",
        "reform": f"int({year} >= {REFORM_YEAR})",
    }


def utc_month_index(timestamp: str) -> str:
    """Convert a timestamp to a UTC month index, where consecutive months differ by one."""
    utc_date = f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
    return f"(year({utc_date}) * 12 + month({utc_date}) - 1)"


def format_month_index(month_index: str) -> str:
    """Format a :func:`utc_month_index` value as 'YYYY-MM'."""
    return f"concat(lpad({month_index} DIV 12, 4, '0'), '-', lpad({month_index} % 12 + 1, 2, '0'))"
