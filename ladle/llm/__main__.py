"""Command line: ``python -m ladle.llm list`` and ``python -m ladle.llm run JOB FOLDER [OUT]``."""

from ladle.__main__ import main
from ladle.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
