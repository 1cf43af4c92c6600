"""A set of star tables with their known row counts, whether built in memory or stored."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class StarTables:
    """Star tables by name; ``counts`` holds row counts where known (for join planning)."""

    tables: Mapping[str, DataFrame]
    counts: Mapping[str, int | None] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def rows(self, name: str) -> int | None:
        return self.counts.get(name)
