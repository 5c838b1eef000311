"""Run one of the built-in corpus jobs."""

from collections.abc import Sequence

from reelfit import cli
from reelfit.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    cli.main(argv, {job.__name__: job for job in JOBS})


if __name__ == "__main__":
    main()
