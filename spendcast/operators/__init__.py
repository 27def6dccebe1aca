"""DataFrame -> DataFrame operators over the order-line log."""
