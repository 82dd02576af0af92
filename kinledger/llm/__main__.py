"""CLI entry point for the corpus jobs: ``python -m kinledger.llm``."""

from kinledger.cli import main
from kinledger.llm import jobs
from kinledger.plans import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
