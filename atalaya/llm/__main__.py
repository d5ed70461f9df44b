"""CLI entry point for the corpus jobs: `python -m atalaya.llm JOB --source FOLDER [options]`."""

from atalaya.cli import discover_jobs, main
from atalaya.llm import jobs
from atalaya.llm.tables import TABLES

if __name__ == "__main__":
    main(offered=discover_jobs(jobs), tables=TABLES)
