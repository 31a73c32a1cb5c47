"""Entry point for ``python -m tillflow`` and for ``spark-submit``."""

from tillflow.cli import main

if __name__ == "__main__":
    main()
