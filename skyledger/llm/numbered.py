"""A dictionary that numbers its keys, for per-task vocabularies."""


class Numbered(dict):
    """``numbered[key]`` is the key's number, in order of first use."""

    def __init__(self):
        self._fresh = []

    def __missing__(self, key: str | bytes) -> int:
        self[key] = n = len(self)
        self._fresh.append(key)
        return n

    def take_fresh(self) -> list:
        """The keys numbered since the last call."""
        fresh, self._fresh = self._fresh, []
        return fresh
