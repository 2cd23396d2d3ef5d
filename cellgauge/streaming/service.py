"""Start, stop and monitor streaming jobs from any machine with access to their checkpoint directory.

A running service writes a heartbeat there and polls for a stop request. No port is opened.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellgauge.sources import files
from cellgauge.streaming.runner import Run

RUNNING = "running"
STOPPED = "stopped"
FAILED = "failed"
LOST = "lost"
_MAX_READ_ATTEMPTS = 5

Stage = Callable[[Run], StreamingQuery]


@dataclass
class StreamingService:
    """Named streaming stages, ordered upstream first, that run and stop together.

    A stage's checkpoint is keyed by the stage name alone, so the stage resumes
    from it even if it last ran as part of another service.
    """

    spark: SparkSession
    name: str
    stages: Mapping[str, Stage]
    run: Run
    heartbeat_seconds: float = 5.0
    lost_after_seconds: float = 120.0
    _queries: dict[str, StreamingQuery] = field(default_factory=dict, init=False)

    def start(self) -> None:
        """Run until a stop is requested, a stage fails or, when draining, the input is exhausted."""
        self._await_predecessors()
        instance_id = uuid.uuid4().hex
        final_state = FAILED
        self._queries = {}
        try:
            for name, stage in self.stages.items():
                self._report(instance_id, RUNNING)
                self._queries[name] = stage(self.run.stage(name))
                # When draining, a stage must finish before the next one checks for available input.
                if self.run.drain and not self._watch(instance_id):
                    break
            self._watch(instance_id)
            final_state = STOPPED
        except KeyboardInterrupt:
            final_state = STOPPED
        finally:
            for query in self._queries.values():
                query.stop()
            self._report(instance_id, final_state)

    def stop(self) -> bool:
        """Request a stop, or return False if the service is not running. A restart resumes from the checkpoint."""
        status = self.status()
        if status["state"] == RUNNING:
            files.make_folder(self.spark, self._stop_request(status["instance"]))
        return status["state"] == RUNNING

    def status(self) -> dict:
        """Return the last heartbeat: ``state``, its timestamp, and each stage's latest batch."""
        if not files.exists(self.spark, self._heartbeat):
            return {"state": STOPPED}
        status = self._read_heartbeat()
        if (
            status["state"] == RUNNING
            and time.time() - status["time"] > self.lost_after_seconds
        ):
            status["state"] = LOST
        return status

    @property
    def _heartbeat(self) -> str:
        return f"{self.run.checkpoint}/_services/{self.name}/heartbeat.json"

    def _await_predecessors(self) -> None:
        """Raise if a live service shares any of these stages. If it was killed, wait for its heartbeat to expire."""
        for name in files.list_names(self.spark, f"{self.run.checkpoint}/_services"):
            other_service = replace(self, name=name)
            initial_status = other_service.status()
            if name != self.name and self.stages.keys().isdisjoint(
                initial_status.get("stages", ())
            ):
                continue
            while (status := other_service.status())["state"] == RUNNING:
                if status != initial_status:
                    raise RuntimeError(
                        f"{name} is already running on {self.run.checkpoint}"
                    )
                time.sleep(self.heartbeat_seconds / 5)

    def _read_heartbeat(self) -> dict:
        """Read the heartbeat, retrying in case of a concurrent write. A file that stays corrupt means the service was killed."""
        for _ in range(_MAX_READ_ATTEMPTS):
            try:
                return json.loads(files.read_text_file(self.spark, self._heartbeat))
            except (ValueError, Py4JJavaError):
                time.sleep(0.2)
        return {"state": LOST}

    def _stop_request(self, instance_id: str) -> str:
        return f"{self.run.checkpoint}/_services/{self.name}/stop-{instance_id}"

    def _watch(self, instance_id: str) -> bool:
        """Wait for the stages to finish, propagating any stage's error. Return False if a stop is requested first."""
        while not files.exists(self.spark, self._stop_request(instance_id)):
            active = [query for query in self._queries.values() if query.isActive]
            for query in self._queries.values():
                if query not in active:
                    query.awaitTermination()
            if not active:
                return True
            self._report(instance_id, RUNNING)
            active[0].awaitTermination(self.heartbeat_seconds)
        return False

    def _report(self, instance_id: str, state: str) -> None:
        stages = {name: {} for name in self.stages}
        for name, query in self._queries.items():
            progress = query.lastProgress
            stages[name] = (
                {"batch": progress.batchId, "rows": progress.numInputRows}
                if progress
                else {}
            )
        status = {
            "state": state,
            "instance": instance_id,
            "time": time.time(),
            "stages": stages,
        }
        files.write_text_file(self.spark, self._heartbeat, json.dumps(status))
