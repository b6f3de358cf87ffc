"""Entry point for ``python -m surgery_atlas`` and for ``spark-submit``."""

from surgery_atlas.cli import main

if __name__ == "__main__":
    main()
