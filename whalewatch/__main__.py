"""Run a job from the command line: `python -m whalewatch --help`."""

from whalewatch.cli import main

if __name__ == "__main__":
    main()
