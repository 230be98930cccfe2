"""Incremental jobs on Structured Streaming: staging files as they land, keeping facts current.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
after the last committed batch, and writes only idempotent or exactly-once
outputs, so a replayed batch changes nothing.
"""

from airepi.streaming.jobs import (
    maintain_airport_arrivals,
    maintain_social_daily,
    stage_flights_continuously,
)

__all__ = ["maintain_airport_arrivals", "maintain_social_daily", "stage_flights_continuously"]
