"""CLI entry point for the corpus jobs: ``python -m backlot.llm JOB FOLDER [options]``."""

from backlot.cli import build_parser, main
from backlot.llm.jobs import JOBS

if __name__ == "__main__":
    main(parser=build_parser({job.__name__: job for job in JOBS}, "backlot.llm"))
