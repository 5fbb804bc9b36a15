"""Entry point for ``python -m sluicebox`` and ``spark-submit``."""

from sluicebox.cli import main

if __name__ == "__main__":
    main()
