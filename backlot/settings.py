"""Default seed and run timestamp, the two parameters that make a run reproducible."""

from datetime import datetime

DEFAULT_SEED = 42
DEFAULT_RUN_TIME = datetime(2025, 12, 1)
