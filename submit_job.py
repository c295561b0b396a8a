"""Entry point for spark-submit, which cannot run a module. Accepts the same arguments as `python -m agelens`."""

from agelens.cli import main

if __name__ == "__main__":
    main()
