"""Entry point for `python -m queuelens` and spark-submit."""

from queuelens.cli import main

if __name__ == "__main__":
    main()
