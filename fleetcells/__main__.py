"""Entry point for `python -m fleetcells` and `spark-submit`."""

from fleetcells.cli import main

if __name__ == "__main__":
    main()
