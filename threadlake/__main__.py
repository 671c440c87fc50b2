"""Command-line entry point."""

from threadlake.cli import main

if __name__ == "__main__":
    main()
