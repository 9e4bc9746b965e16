"""Mappings from table name to DataFrame for a layer."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """A mapping that builds each DataFrame on first access, so a job opens only the inputs it needs."""

    def __init__(self, names: Iterable[str], build_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._plan = build_table
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._planned:
            self._planned[name] = self._plan(name)
        return self._planned[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
