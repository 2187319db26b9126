"""Run a job with ``python -m logwharf <command>``, or pass this file to ``spark-submit``."""

from logwharf.cli import main

if __name__ == "__main__":
    main()
