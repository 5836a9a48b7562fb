"""DataFrame -> DataFrame operators. None of them collects a fact table to the driver."""
