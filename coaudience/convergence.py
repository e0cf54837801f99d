"""Stopping criteria for iterative algorithms."""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

MAX_STEPS = 200


class NotConverged(UserWarning):
    """An algorithm hit its iteration limit, so its result is less accurate than requested."""


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop once the change per step is at most ``tolerance``; each algorithm defines the metric."""

    tolerance: float
    max_steps: int = MAX_STEPS

    def __post_init__(self):
        if self.tolerance < 0 or self.max_steps < 1:
            raise ValueError("need a tolerance of at least 0, and at least one step")

    def steps(self, algorithm: str) -> Iterator[int]:
        """Yield step numbers and warn if they run out. The caller must break on convergence."""
        yield from range(self.max_steps)
        message = f"{algorithm} did not come within {self.tolerance} in {self.max_steps} steps"
        warnings.warn(message, NotConverged, stacklevel=2)
