"""Run one corpus job from the command line: `python -m rillwork.llm JOB DATA_DIR`."""

from __future__ import annotations

from collections.abc import Sequence

from rillwork.__main__ import main as run_job
from rillwork.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    run_job(argv, {name: getattr(queries, name) for name in queries.__all__})


if __name__ == "__main__":
    main()
