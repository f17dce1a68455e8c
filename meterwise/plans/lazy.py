"""Named sets of tables whose members are built on first use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


class LazyTables:
    """Holds DataFrames or zero-argument builders by name; a builder runs on first access.

    Building a DataFrame analyses its plan on the driver, so a query that
    needs two of eight tables should not pay for the other six.
    """

    names: tuple[str, ...] = ()

    def __init__(self, **parts: DataFrame | Callable[[], DataFrame]):
        unknown = set(parts) - set(self.names)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        missing = set(self.names) - set(parts)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        self._parts = dict(parts)

    def __getattr__(self, name: str) -> DataFrame:
        parts = self.__dict__.get("_parts")
        if parts is None or name not in parts:
            raise AttributeError(name)
        value = parts[name]
        if not isinstance(value, DataFrame):
            value = value()
            parts[name] = value
        return value

    def replaced(self, **parts: DataFrame | Callable[[], DataFrame]):
        return type(self)(**{**self._parts, **parts})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.names}
