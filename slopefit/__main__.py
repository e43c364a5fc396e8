"""Entry point for `python -m slopefit` and spark-submit."""

from slopefit.cli import main

if __name__ == "__main__":
    main()
