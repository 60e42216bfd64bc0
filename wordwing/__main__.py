"""Entry point for ``python -m wordwing`` and for spark-submit."""

from wordwing.cli import main

if __name__ == "__main__":
    main()
