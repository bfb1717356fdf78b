"""Production jobs: load the lake, build and refresh the warehouse tables, and serve the dashboard."""
