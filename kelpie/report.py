"""Side counters that a job reports next to its result rows.

Jobs return DataFrames; counts such as malformed lines or dictionary
misses are gathered in the same pass with ``DataFrame.observe`` (so no
second scan) or, where a count needs its own aggregate, as a small lazy
DataFrame.  A caller passes a ``JobReport`` to receive them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation


@dataclass
class JobReport:
    observations: dict[str, Observation] = field(default_factory=dict)
    frames: dict[str, DataFrame] = field(default_factory=dict)
    values: dict[str, Any] = field(default_factory=dict)

    def observe(self, name: str) -> Observation:
        obs = Observation(name)
        self.observations[name] = obs
        return obs

    def metrics(self, name: str) -> dict[str, Any]:
        """Metrics of an observation; blocks until its action has run."""
        return self.observations[name].get

    def frame(self, name: str, df: DataFrame) -> None:
        self.frames[name] = df

    def value(self, name: str, v: Any) -> None:
        self.values[name] = v


def observe_into(df: DataFrame, report: JobReport | None, name: str, *exprs) -> DataFrame:
    """Attach ``exprs`` as observed metrics when a report is requested."""
    if report is None:
        return df
    return df.observe(report.observe(name), *exprs)
