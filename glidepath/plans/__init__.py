"""Flight domain logic, implemented as DataFrame transformations."""
