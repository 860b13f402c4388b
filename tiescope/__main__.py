"""Entry point for ``python -m tiescope`` and for ``spark-submit``."""

from tiescope.cli import main

if __name__ == "__main__":
    main()
