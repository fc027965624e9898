"""CLI entry point: ``python -m fieldaudit``."""

from fieldaudit.cli import main

raise SystemExit(main())
