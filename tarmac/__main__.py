"""Run one of the flight jobs from the command line (see :mod:`tarmac.cli`)."""

from tarmac.cli import main

main()
