"""Run a job with ``python -m tillwise`` or by passing this file to ``spark-submit``."""

from tillwise.cli import main

if __name__ == "__main__":
    main()
