"""`python -m agelens.llm JOB DATA_DIR` runs one corpus job."""

from agelens.cli import discover_jobs, main
from agelens.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
