"""SQL expression builders and scalar formulas for computing statistical test results."""
