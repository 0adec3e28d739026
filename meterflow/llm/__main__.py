"""CLI entry point for running an operator on a corpus directory with `python -m meterflow.llm` or `spark-submit`."""

from meterflow.cli import main
from meterflow.jobs import get_module_jobs
from meterflow.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
