"""Command-line entry point for the corpus jobs: ``python -m riskloom.llm JOB``."""

from riskloom.cli import main
from riskloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
