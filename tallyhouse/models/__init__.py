"""Models trained on sales data. Those that take a cutoff use only facts before that date, so they can be backtested."""
