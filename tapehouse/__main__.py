"""CLI entry point for `python -m tapehouse` and `spark-submit`."""

from tapehouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
