"""Entry point for ``python -m daymart`` and ``spark-submit``."""

from daymart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
