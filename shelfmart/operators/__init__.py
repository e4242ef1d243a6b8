"""DataFrame transformations that are independent of source and sink locations."""
