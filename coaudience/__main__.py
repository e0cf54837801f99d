"""CLI entry point for ``python -m coaudience`` and ``spark-submit``."""

from coaudience.cli import main

if __name__ == "__main__":
    main()
