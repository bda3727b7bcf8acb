"""Fault injection that interrupts warehouse writes to test crash recovery on real storage."""

from __future__ import annotations

from dataclasses import replace

from tripmart.sources.files import Location
from tripmart.sources.table import StagedWrite, Table
from tripmart.sources.warehouse import Warehouse


class SimulatedStop(RuntimeError):
    """Raised to simulate a job being killed."""


class FaultInjectingTable(Table):
    """A table that publishes only the last part of a staged write, then simulates a crash.

    This is the worst case for a lookback merge: the latest pickups are visible, so a naive
    restart would advance its cutoff past the partitions that are still missing.
    """

    def _publish_rows(self, staging_dir: Location, write: StagedWrite) -> None:
        if write.adding:
            last = write.adding[-1:]
            super()._publish_rows(
                staging_dir, replace(write, replacing=[], emptied=[], adding=last)
            )
        else:
            self._overwrite(staging_dir, replace(write, replacing=write.replacing[-1:]))
        raise SimulatedStop(f"stopped while writing {self.name}")


class FaultInjectingWarehouse(Warehouse):
    """A warehouse whose tables raise `SimulatedStop` on every staged write."""

    def table(self, name: str) -> Table:
        table = super().table(name)
        return FaultInjectingTable(table.layer, table.name, table.layout)
