"""Entry point for ``python -m gaugeflow``. Can also be passed to ``spark-submit``."""

from gaugeflow.cli import main

if __name__ == "__main__":
    main()
