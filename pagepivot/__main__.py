"""Entry point for ``python -m pagepivot`` and ``spark-submit``."""

from pagepivot.cli import main

main()
