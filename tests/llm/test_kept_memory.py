"""What a Python process keeps between tasks."""

from __future__ import annotations

import weakref

from rosterflow.llm.batches import kept


class Memory:
    def __init__(self, name: str) -> None:
        self.name = name


class Other(Memory):
    def __init__(self, name: str) -> None:
        assert first() is None  # freed before the next one is built
        super().__init__(name)


first = lambda: None


def test_only_the_latest_object_is_kept():
    global first
    first = weakref.ref(kept(Memory, "a"))
    assert kept(Memory, "a") is first()
    assert kept(Other, "a").name == "a"
