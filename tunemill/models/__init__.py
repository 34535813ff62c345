"""Models trained on listening history."""

from datetime import date

# Default train/holdout split: models are trained on plays before this date and evaluated on plays on or after it.
HOLDOUT_START = date(2025, 3, 17)
