"""Default parameters of the shop's reports."""

DAY = "2026-05-07"
KEYWORD = "lumo"
PAGE = 1
PAGE_SIZE = 10
FACET_FIELD = "user_gender"
FACET_SIZE = 5
# Start-ups received before this instant form the "already seen" set of an
# incremental DAU load.
UNSEEN_CUTOFF = "2026-05-08 00:00:00"
AS_OF = "2026-05-15"
TZ = "UTC"
