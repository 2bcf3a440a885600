"""Early-stopping rules for boosting, based on the validation error after each round."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar, Protocol

# Below this mean squared error, `ToleranceRule` requires an absolute, not relative, improvement.
ERROR_FLOOR = 0.01


class StoppingRule(Protocol):
    """A rule that stops training ``waits`` rounds after the last round it keeps."""

    name: str
    waits: int

    def kept_rounds(self, errors: Sequence[float]) -> int:
        """Return the number of rounds to keep (at least 1), given their mean squared ``errors``."""


@dataclass(frozen=True)
class PatienceRule:
    """Stop after ``waits`` rounds without improvement, keeping rounds up to the first best one."""

    waits: int
    name: ClassVar[str] = "patience"

    def kept_rounds(self, errors: Sequence[float]) -> int:
        best_index = 0
        for index, error in enumerate(errors):
            if index - best_index > self.waits:
                break
            if error < errors[best_index]:
                best_index = index
        return best_index + 1


@dataclass(frozen=True)
class ToleranceRule:
    """Stop at the first round whose improvement is less than ``share`` times the remaining error.

    This matches Spark ML's ``validationTol``. It is cheaper than `PatienceRule`, but a single noisy
    round can stop training.
    """

    share: float = 1e-4
    name: ClassVar[str] = "tolerance"
    waits: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if not self.share > 0:
            raise ValueError(f"the tolerance must be positive, not {self.share}")

    def kept_rounds(self, errors: Sequence[float]) -> int:
        n_rounds = 1
        for previous, current in pairwise(errors):
            if previous - current < self.share * max(current, ERROR_FLOOR):
                break
            n_rounds += 1
        return n_rounds


def should_stop(rule: StoppingRule | None, errors: Sequence[float]) -> bool:
    return rule is not None and len(errors) >= rule.kept_rounds(errors) + rule.waits
