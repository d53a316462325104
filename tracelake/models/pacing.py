"""Rate limiting for endpoint calls from a distributed job."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame


class RateLimiter:
    """Enforces a minimum interval between calls within one task."""

    def __init__(self, interval_seconds: float) -> None:
        self._interval = interval_seconds
        self._next_call = 0.0

    def wait(self) -> None:
        """Block until the next call is allowed."""
        if self._interval:
            time.sleep(max(0.0, self._next_call - time.monotonic()))
            self._next_call = time.monotonic() + self._interval


@dataclass(frozen=True)
class Pacing:
    """Limits on the number of concurrent tasks calling a model and on their combined call rate.

    The default applies no repartitioning or throttling.
    """

    tasks: int | None = None
    calls_per_second: float | None = None

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit <= 0
            for limit in (self.tasks, self.calls_per_second)
        ):
            raise ValueError("tasks and calls_per_second must be positive.")
        if self.calls_per_second and not self.tasks:
            raise ValueError(
                "A rate limit is shared among tasks, so set their number too."
            )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition evenly across the configured number of tasks, if set."""
        return df.repartition(self.tasks) if self.tasks else df

    def throttle(self) -> RateLimiter:
        """Create a limiter for one task's share of the rate limit."""
        return RateLimiter(
            self.tasks / self.calls_per_second if self.calls_per_second else 0.0
        )


NO_RATE_LIMIT = Pacing()
