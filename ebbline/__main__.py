"""Entry point for ``python -m ebbline`` and ``spark-submit``."""

from ebbline.cli import main

if __name__ == "__main__":
    main()
