"""Fault injection for testing job failures."""

from __future__ import annotations

from matinee.sources.warehouse import Warehouse


class FailingWarehouse(Warehouse):
    """A warehouse over the same tables that raises just before or after publishing a given table version."""

    MESSAGE = "failure made up for the test"

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        version: int,
        after_publishing: bool = False,
    ):
        super().__init__(warehouse.spark, warehouse.root)
        self._fatal = (table, version)
        self._after_publishing = after_publishing

    def publish(self, staged, keep=(), **notes):
        if (staged.table, staged.number) != self._fatal:
            return super().publish(staged, keep, **notes)
        if self._after_publishing:
            super().publish(staged, keep, **notes)
        raise RuntimeError(self.MESSAGE)
