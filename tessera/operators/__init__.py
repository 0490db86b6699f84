"""DataFrame-in, DataFrame-out transforms.  None of them collects table data."""
