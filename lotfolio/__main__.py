"""Entry point for ``python -m lotfolio`` and for ``spark-submit``."""

from lotfolio.cli import main

if __name__ == "__main__":
    main()
