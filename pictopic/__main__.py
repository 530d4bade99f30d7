"""Entry point for ``python -m pictopic`` and ``spark-submit``."""

from pictopic.cli import main

if __name__ == "__main__":
    main()
