"""DataFrame operators: general-purpose transformations and finance history analyses."""
