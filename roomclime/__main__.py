"""CLI entry point for ``python -m roomclime`` and ``spark-submit``."""

from roomclime.cli import main

raise SystemExit(main())
