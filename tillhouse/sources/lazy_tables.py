"""A collection of tables that are loaded or built on first access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from threading import Lock

from pyspark.sql import DataFrame


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping that loads each table once, on first access, so jobs load only the tables they need."""

    def __init__(self, names: Iterable[str], load_table: Callable[[str], DataFrame]):
        self._locks = {name: Lock() for name in names}
        self._opened: dict[str, DataFrame] = {}
        self._open_table = load_table

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)
