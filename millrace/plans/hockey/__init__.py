"""Hockey league pipelines, from raw statistics API responses to warehouse tables and reports."""
