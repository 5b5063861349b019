"""Entry point for ``python -m ticksieve``."""

from ticksieve.cli import main

if __name__ == "__main__":
    main()
