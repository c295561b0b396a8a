"""Run a job with `python -m agelens`."""

from agelens.cli import main

main()
