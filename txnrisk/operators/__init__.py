"""DataFrame transformations. They are independent of storage paths, which the plans supply."""
