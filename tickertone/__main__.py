"""CLI entry point. Run with ``python -m tickertone`` or pass this file to spark-submit."""

from tickertone.cli import main

if __name__ == "__main__":
    main()
