"""Persistent journal of a run's completed steps."""

import json
import logging
import uuid
from collections.abc import Callable

from ledgerstar.sources.folder import Folder
from ledgerstar.sources.lake import Lake

log = logging.getLogger(__name__)


class Journal:
    """Track a run with one marker file per completed step. Reuse the ``run_id`` to resume the run.

    A step is recorded only after its tables are fully written, and every step is idempotent, so a
    run can safely be interrupted at any point.
    """

    def __init__(self, lake: Lake, run_id: str | None = None):
        self.run_id = run_id or uuid.uuid4().hex
        self._folder = Folder(lake.spark, f"{lake.root}/journal/{self.run_id}")
        log.info("run %s", self.run_id)

    def once(self, step: str, action: Callable[[], dict | None]) -> dict | None:
        """Run ``action`` and return its result, or return the recorded result if the step already completed."""
        marker_file = f"{step}.json"
        if self._folder.has(marker_file):
            log.info("%s was finished earlier", step)
            return json.loads(self._folder.read_text(marker_file))
        notes = action()
        self.record(step, notes)
        return notes

    def record(self, step: str, notes: dict | None) -> None:
        self._folder.publish_text(f"{step}.json", json.dumps(notes))
