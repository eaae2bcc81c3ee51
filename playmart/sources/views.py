"""Table mappings whose DataFrames are loaded or derived lazily."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextvars import copy_context
from threading import Lock

from pyspark.sql import DataFrame


class LazyViews(Mapping[str, DataFrame]):
    """A thread-safe mapping that builds each table in ``names`` once, on first access, with ``view_factory(name)``.

    The factory runs in the scratch scope that was active when the mapping was created, so each view
    outlives the job that first accesses it.
    """

    def __init__(
        self, names: Iterable[str], view_factory: Callable[[str], DataFrame]
    ) -> None:
        self._locks = {name: Lock() for name in names}
        self._define = view_factory
        self._context = copy_context()
        self._defined: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._defined:
                self._defined[name] = self._context.copy().run(self._define, name)
        return self._defined[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __contains__(self, name: object) -> bool:
        return name in iter(self)

    def __len__(self) -> int:
        return sum(1 for _ in self)
