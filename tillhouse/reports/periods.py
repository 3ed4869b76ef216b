"""The default reporting period. Every report that uses it accepts date arguments to override it."""

from datetime import date

FIRST_DAY = date(2025, 3, 1)
LAST_DAY = date(2026, 8, 31)
