"""Machine learning models, exposed as DataFrame transformations."""
