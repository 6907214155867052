"""Model evaluation metrics on held-out data."""

from dataclasses import dataclass


@dataclass(frozen=True)
class HoldoutMetric:
    """One metric for a model and its baseline. A score is None if no cases could be scored."""

    measure: str
    model: float | None
    baseline: float | None
    cases: int

    def __str__(self) -> str:
        return f"{self.measure} {self.model} against a baseline of {self.baseline}, on {self.cases} held-out cases"
