"""Process a run's batch windows in resumable passes."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from glidepath.jobs.outputs import Outputs
from glidepath.plans.run import Run
from glidepath.plans.scope import Scope
from glidepath.sources.filesystem import Folder, make_timestamped_name

# Batches in a pass share one scan of each feed; an interruption loses at most the current pass.
BATCHES_PER_PASS = 16


@contextmanager
def batch_run(run: Run, outputs: Outputs, job: str, resume: bool) -> Iterator[str]:
    """Yield the run id used to tag batches, so a resumed run reuses only its own output.

    With ``resume``, reuse the id of the job's latest run with the same inputs and settings if it is
    unfinished. Otherwise generate a new id. The run is marked finished when the block exits without error.
    """
    config_hash = hashlib.sha256(
        repr((run.sources.data_dir, run.scope.airports, run.parameters)).encode()
    ).hexdigest()
    runs_dir = Folder(run.spark, outputs.path_of("runs", job, config_hash))
    last_run_id = max(runs_dir.names(), default="").rpartition(".")[0]
    if resume and last_run_id and not runs_dir.has(f"{last_run_id}.finished"):
        run_id = last_run_id
    else:
        run_id = make_timestamped_name()
        runs_dir.write_json(f"{run_id}.started", {"airports": run.scope.codes})
    yield run_id
    runs_dir.write_json(f"{run_id}.finished", {})


def pending_passes(
    run: Run, done: Collection[str], batches_per_pass: int
) -> Iterator[Run]:
    """Yield a run per pass over the batches not in ``done``, sorted by start time so each covers one period."""
    batches = run.scope.batches()
    if not batches.airports:
        # Run an empty pass so the outputs still get a schema.
        yield run.over(batches)
    pending = [
        batch
        for batch, partition in zip(batches.airports, batches.parts, strict=True)
        if partition not in done
    ]
    pending.sort(key=lambda batch: batch.start_time)
    for offset in range(0, len(pending), batches_per_pass):
        yield run.over(
            Scope(
                run.spark, pending[offset : offset + batches_per_pass], by_window=True
            )
        )
