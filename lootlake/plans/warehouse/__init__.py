"""Star-schema warehouse tables, load job and reports."""
