"""Run a corpus query from the command line: `python -m tallyhouse.llm --help`."""

from tallyhouse.cli import main
from tallyhouse.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
