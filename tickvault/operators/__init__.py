"""DataFrame -> DataFrame operators. None of them collects ticks to the driver."""
