"""Entry point for ``python -m gridcast JOB DATA_DIR`` and ``spark-submit``."""

from gridcast.cli import main

main()
