"""DataFrame transformations. General-purpose ones are defined here, and domain-specific ones in subpackages."""
