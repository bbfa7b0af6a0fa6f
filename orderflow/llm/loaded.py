"""Models and vocabularies that tasks load from files."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

_held: dict[tuple[str, str, str], Any] = {}


def held_alone(load: Callable[[str], Any]) -> Callable[[str], Any]:
    """Keep what ``load`` makes of a file for later tasks of a worker process, until another file is loaded.

    Workers outlive a job, so each would come to hold the vocabularies of all jobs so far.
    """

    @wraps(load)
    def get(path: str) -> Any:
        key = (load.__module__, load.__qualname__, path)
        found = _held.get(key)
        if found is None:
            _held.clear()
            found = _held[key] = load(path)
        return found

    return get
