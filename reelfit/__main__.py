"""Entry point for ``python -m reelfit`` and ``spark-submit reelfit/__main__.py``."""

from reelfit.cli import main

if __name__ == "__main__":
    main()
