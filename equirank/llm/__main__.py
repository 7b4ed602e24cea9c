"""CLI entry point for the corpus jobs: `python -m equirank.llm --help`."""

from equirank.cli import main
from equirank.llm import jobs

if __name__ == "__main__":
    main(jobs={name: getattr(jobs, name) for name in jobs.__all__})
