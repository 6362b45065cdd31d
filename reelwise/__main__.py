"""Run a job with ``python -m reelwise`` or by passing this file to ``spark-submit``."""

from reelwise.cli import main

if __name__ == "__main__":
    main()
