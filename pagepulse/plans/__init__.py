"""Reports and runnable jobs built from the operators."""
