"""Recoverable swaps of validated files into table directories.

The move plan is persisted before the first move, and the next process to open one of the tables
applies any remaining moves. All old files are moved out before any new file is moved in, so even a
reader unaware of this protocol never sees old rows in one table alongside new rows in another.
"""

import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from tendermill.errors import TendermillError, WarehouseNotReadyError
from tendermill.sources.files import Location, OwnLocation

# Sibling directory of the tables for drafts and superseded files. Readers skip "_"-prefixed names.
BACKUP_FOLDER = "_aside"
PATIENCE_SECONDS = 30

_swap_lock = threading.RLock()


class TableSwap:
    """A set of file moves that updates table directories under the same parent."""

    def __init__(self, tables: Sequence[Location]):
        self.tables = tables
        self.leftovers: list[OwnLocation] = []
        self._out: list[tuple[Location, Location]] = []
        self._in: list[tuple[Location, Location]] = []

    def take_out(self, file: Location, target: Location) -> None:
        self._out.append((file, target))

    def put_in(self, file: Location, target: Location) -> None:
        self._in.append((file, target))

    def run(self) -> None:
        """Apply the moves, then delete this run's temporary directories (``leftovers``)."""
        moves = self._out[::-1] + self._in
        if not moves:
            return
        parent = self.tables[0].parent
        plan = {
            "tables": [table.name for table in self.tables],
            "moves": [
                [loc.path.removeprefix(f"{parent.path}/") for loc in move]
                for move in moves
            ],
        }
        with _swap_lock:
            if missing := next((file for file, _ in moves if not file.exists()), None):
                raise TendermillError(
                    f"Another job has changed {missing.path}; run this one again"
                )
            plan_file = (_pending(parent) / f"{uuid.uuid4().hex}.json").create_json(
                plan
            )
            _apply_pending_moves(parent, plan_file, plan)
            plan_file.remove()
        for folder in self.leftovers:
            folder.remove()


@contextmanager
def settled(table: Location, complete: bool) -> Iterator[None]:
    """Complete or wait for the table's pending swaps, then run the block under the swap lock."""
    deadline = time.monotonic() + PATIENCE_SECONDS
    with _swap_lock:
        while pending_swap := _find_pending_swap(table):
            plan_file, plan = pending_swap
            if complete:
                _apply_pending_moves(table.parent, plan_file, plan)
                if plan_file.exists():
                    plan_file.move_to(
                        table.parent / BACKUP_FOLDER / "_completed" / plan_file.name
                    )
            elif time.monotonic() < deadline:
                time.sleep(0.2)
            else:
                raise WarehouseNotReadyError(
                    f"A job stopped while switching {table.path}"
                )
        yield


def _pending(parent: Location) -> Location:
    return parent / BACKUP_FOLDER / "_pending"


def _find_pending_swap(table: Location) -> tuple[Location, dict] | None:
    pending_dir = _pending(table.parent)
    for name in pending_dir.names():
        plan = (pending_dir / name).read_json() if name.endswith(".json") else {}
        if table.name in plan.get("tables", ()):
            return pending_dir / name, plan
    return None


def _apply_pending_moves(parent: Location, written: Location, plan: dict) -> None:
    """Apply the remaining moves, unless another process completes the plan concurrently."""
    for source, target in plan["moves"]:
        if not (parent / target).exists() and written.exists():
            (parent / source).move_to(parent / target)
