"""Run a corpus job: ``python -m landfall.llm JOB DATA_DIR``."""

from landfall.cli import main
from landfall.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(["landfall.llm.jobs"]))
