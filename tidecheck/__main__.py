"""Entry point for ``python -m tidecheck`` and ``spark-submit``."""

from tidecheck.cli import main

if __name__ == "__main__":
    main()
