"""Where a streamed table and its checkpoint live."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layer:
    """A streamed table and the checkpoint that belongs to it.

    Both paths derive from one root, because a sink and its checkpoint must stay together:
    a new checkpoint on an old sink would skip batch ids already in the sink's log.
    """

    table: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, name: str) -> "Layer":
        root = root.rstrip("/")
        return cls(table=f"{root}/{name}", checkpoint=f"{root}/checkpoints/{name}")
