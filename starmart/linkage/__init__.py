"""Record linkage for duplicate customers and products in the source systems."""
