"""Entry point for `python -m blotter`."""

from blotter.cli import main

raise SystemExit(main())
