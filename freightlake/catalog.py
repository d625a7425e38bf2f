"""Names of the runnable jobs, for the command line."""

from __future__ import annotations

import inspect

from freightlake.jobs import batch, incremental, model, reports, streams


def _jobs(module) -> dict:
    """The functions that a job module defines with the signature job(spark, source_dir)."""
    return {name: job for name, job in inspect.getmembers(module, inspect.isfunction)
            if job.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(job).parameters)[:2] == ["spark", "source_dir"]}


JOBS = {name: job for module in (batch, incremental, model, reports, streams) for name, job in _jobs(module).items()}
