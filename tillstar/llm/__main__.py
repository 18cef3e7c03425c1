"""Run one corpus job from the command line: `python -m tillstar.llm JOB --source CORPUS`."""

import sys

from tillstar.cli import main
from tillstar.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
