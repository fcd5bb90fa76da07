"""Entry point for ``python -m filmroom`` and ``spark-submit``."""

from filmroom.cli import main

if __name__ == "__main__":
    main()
