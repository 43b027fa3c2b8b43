"""Data quality checks on the warehouse tables that the extract and the model depend on."""
