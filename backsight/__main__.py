"""Entry point for `python -m backsight` and for spark-submit."""

from backsight.cli import main

if __name__ == "__main__":
    main()
