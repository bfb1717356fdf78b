"""Entry point of `python -m ticketlake.llm`."""

from ticketlake.llm.cli import main

main()
