"""CLI entry point for the corpus jobs: ``python -m tillbook.llm JOB FOLDER``."""

from tillbook.cli import find_module_jobs, main
from tillbook.llm import queries

if __name__ == "__main__":
    main(offered=find_module_jobs(queries))
