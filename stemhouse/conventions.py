"""Business codes shared by the source systems, the workbooks and the warehouse."""

from datetime import date, datetime

# Movement types that count as production.
PRODUCTION_TYPES = ("EP", "RI", "AP")

# Origin of a budget line: a user's workbook, or the planning system.
USER_ORIGIN = "Usuario"
SYSTEM_ORIGIN = "Sistema"

# Sentinel date for staged budget lines whose week has not yet been resolved to a date.
PLACEHOLDER_DATE = date(1990, 1, 1)

# The calendar type whose weeks start on Monday.
ISO_CALENDAR = "ISO"

# Jobs never read the system clock. Queries use this run time unless the caller provides one.
DEFAULT_RUN_TIME = datetime(2021, 2, 4, 14, 5)
