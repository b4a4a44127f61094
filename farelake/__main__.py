"""Entry point for ``python -m farelake``."""

from farelake.cli import main

raise SystemExit(main())
