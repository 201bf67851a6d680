"""Command-line entry point for the corpus jobs: ``python -m claimloom.llm --help``."""

from claimloom.cli import main
from claimloom.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, description="Prepare text corpora for training language models.")
