"""End-to-end jobs built from the operators: feature matrices, forecasts and table maintenance."""
