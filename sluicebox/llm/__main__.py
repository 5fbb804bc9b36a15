"""Run a corpus query: ``python -m sluicebox.llm QUERY --data-dir FOLDER``."""

from sluicebox.cli import main
from sluicebox.jobs import get_module_jobs
from sluicebox.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
