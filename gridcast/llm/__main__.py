"""Run the corpus queries from the command line: ``python -m gridcast.llm --help``."""

from gridcast.cli import discover_jobs, main
from gridcast.llm import queries

main(jobs=discover_jobs([queries]))
