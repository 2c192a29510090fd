"""Default job parameters."""

from datetime import timedelta
from fractions import Fraction

# Symbols to ingest, the topic their bars are published to, and the storage namespace.
WATCHLIST = "AAPL,MSFT"
TOPIC = "raw-financial-data"
NAMESPACE = "finance"

# Aggregation window duration, and the watermark delay for late ticks.
WINDOW = timedelta(minutes=5)
LATENESS = timedelta(minutes=1)

# Days of history used for reports and model training.
LOOKBACK_DAYS = 30

# Minimum number of windows for a per-symbol model, the holdout fraction, and trees per forest.
MIN_HISTORY = 100
TEST_FRACTION = Fraction(1, 5)
NUM_TREES = 100
SEED = 7
