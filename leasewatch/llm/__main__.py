"""Entry point for ``python -m leasewatch.llm`` and for ``spark-submit``."""

from leasewatch.llm.cli import main

if __name__ == "__main__":
    main()
