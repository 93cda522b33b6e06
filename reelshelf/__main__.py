"""Entry point for running the jobs with `python -m reelshelf` or spark-submit."""

from reelshelf.cli import main

if __name__ == "__main__":
    main()
