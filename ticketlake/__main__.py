"""Entry point for `python -m ticketlake` and `spark-submit`."""

from ticketlake.cli import main

raise SystemExit(main())
