"""Catalogue of a warehouse's input files."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from farehouse.storage.files import Location


def check_month(label: str) -> str:
    """Validate and return a label. It must be ``yyyy-MM`` because months are compared as text."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", label):
        raise ValueError(f"a month is written yyyy-MM, not {label!r}")
    return label


def first_day(month: str) -> date:
    """Return the first day of a ``yyyy-MM`` month."""
    return date.fromisoformat(f"{check_month(month)}-01")


def next_month_start(month: str) -> date:
    """Return the first day of the month following a ``yyyy-MM`` month."""
    return (first_day(month) + timedelta(days=31)).replace(day=1)


def month_table_name(month: str) -> str:
    """Return the table name for a month's trip file."""
    return f"trips_{month.replace('-', '_')}"


@dataclass(frozen=True)
class Catalogue:
    """Paths of the monthly trip files, keyed by ``yyyy-MM`` label, and of the zone lookup.

    ``descriptions`` overrides the default source descriptions, keyed by table name.
    """

    months: Mapping[str, str]
    zones: str
    descriptions: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.months:
            raise ValueError("a catalogue needs at least one monthly file")
        for month in self.months:
            check_month(month)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Catalogue":
        """Read a JSON file of the form ``{"months": {"2024-01": path}, "zones": path}``."""
        return cls(**json.loads(Location(spark, path).read_text()))

    def as_json(self) -> dict[str, object]:
        optional_fields = (
            {"descriptions": dict(self.descriptions)} if self.descriptions else {}
        )
        return {"months": dict(self.months), "zones": self.zones, **optional_fields}

    def with_month(self, month: str, path: str) -> "Catalogue":
        return replace(self, months={**self.months, month: path})

    def without_month(self, month: str) -> "Catalogue":
        return replace(
            self,
            months={key: path for key, path in self.months.items() if key != month},
        )

    def named_descriptions(self) -> dict[str, str]:
        """Return each source's description, keyed by table name."""
        defaults = {
            month_table_name(
                month
            ): f"The trip records delivered for {month}, faults included."
            for month in self.months
        }
        defaults["zone_lookup"] = (
            "The delivered list of zones, with boroughs and service areas."
        )
        return {
            name: self.descriptions.get(name, "").strip() or defaults[name]
            for name in defaults
        }

    def named_paths(self) -> dict[str, str]:
        """Return each source's path, keyed by table name (e.g. ``trips_2024_01``)."""
        trip_paths = {
            month_table_name(month): path for month, path in sorted(self.months.items())
        }
        return {**trip_paths, "zone_lookup": self.zones}
