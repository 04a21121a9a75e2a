"""Default query parameters, chosen for a mid-2025 export of the tables."""

from datetime import UTC, date, datetime

AS_OF = datetime(2025, 7, 1, tzinfo=UTC)

# First weekly run of the usage metrics (a Monday).
FIRST_METRICS_RUN = datetime(2023, 1, 2, tzinfo=UTC)

# Train/test split cutoffs: models are trained on earlier data and evaluated on the rest.
PITCH_MODELS_TEST_FROM = date(2024, 7, 1)
SUGGESTIONS_TEST_FROM = datetime(2025, 4, 1, tzinfo=UTC)
