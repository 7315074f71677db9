"""CLI entry point. Can also be passed to ``spark-submit`` as the application script."""

from settlebook.cli import main

if __name__ == "__main__":
    main()
