"""Run a corpus job from the command line: python -m shopwarden.llm JOB DATA_DIR [options]."""

from shopwarden.cli import discover_jobs, main
from shopwarden.llm import queries

if __name__ == "__main__":
    main(available=discover_jobs(queries))
