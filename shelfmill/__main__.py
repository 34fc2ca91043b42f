"""Run with ``python -m shelfmill``, or pass this file to ``spark-submit``."""

from shelfmill.cli import main

main()
