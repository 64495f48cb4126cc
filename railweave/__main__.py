"""Entry point for ``python -m railweave`` and ``spark-submit``."""

from railweave.cli import main

if __name__ == "__main__":
    main()
