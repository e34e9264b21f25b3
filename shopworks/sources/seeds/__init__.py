"""Small versioned CSV lookups shipped with the package."""
