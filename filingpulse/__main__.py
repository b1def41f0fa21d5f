"""Entry point for ``python -m filingpulse`` and for ``spark-submit``."""

from filingpulse.cli import main

if __name__ == "__main__":
    main()
