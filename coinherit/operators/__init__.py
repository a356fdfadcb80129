"""Analysis operators, implemented as DataFrame transformations."""
