"""Entry point for ``python -m gaugeflow`` and for spark-submit."""

from gaugeflow.cli import main

if __name__ == "__main__":
    main()
