"""Default parameters of the jobs: the span of the view log and its period grid.

The log runs from 2026-02-01 to 2026-07-31. Weeks end on Sundays, starting
with 2026-02-08, so the grid of week ends runs 2026-02-08, 2026-02-15, ...
2026-07-26. Single-week reports default to the last full week of the span.
"""

# Dataset bounds: views strictly between these two instants are in the log.
DATASET_START = "2026-02-01 00:00:00"
DATASET_END = "2026-08-01 00:00:00"

# Day range covered by daily reports (inclusive).
FIRST_DAY = "2026-02-01"
LAST_DAY = "2026-07-31"

# Weekly grid (inclusive) and the default week end for single-week reports.
FIRST_WEEK_END = "2026-02-08"
LAST_WEEK_END = "2026-07-26"
WEEK_END = "2026-07-26"

# Anchor of 30-day reports: the month before this day, the day itself excluded.
MONTH_ANCHOR = "2026-08-01"

# Tiers and premium labels of subscription packages.
TIERS = ("T1", "T2", "T3")
PREMIUM_LABELS = ("None", "VIASAT", "CMORE", "VIASAT & CMORE")
