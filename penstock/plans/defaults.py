"""Default arguments for the predefined queries.

The dates match the sample utility dataset. The CLI never uses them; it uses the current time instead.
"""

from datetime import date, datetime

RUN_TIME = datetime(2024, 3, 5, 12, 0, 30)
BACKFILL_START = datetime(2024, 1, 1)
FLOW_FORECAST_START = datetime(2024, 2, 27)
CONSUMPTION_FORECAST_START = date(2023, 12, 1)
INCIDENT_SCORING_START = date(2024, 2, 15)
LOCAL_ZONE = "America/Sao_Paulo"

# Minimum number of batches when replaying historical data through an incremental or streaming job.
NUM_BATCHES = 2
