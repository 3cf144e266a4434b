"""See the package docstring of courtside."""
