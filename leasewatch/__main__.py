"""Entry point for ``python -m leasewatch`` and for ``spark-submit``."""

from leasewatch.cli import main

if __name__ == "__main__":
    main()
