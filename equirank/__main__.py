"""CLI entry point for `python -m equirank` and spark-submit."""

from equirank.cli import main

if __name__ == "__main__":
    main()
