"""Customer, delivery, web and order analytics for a recipe and meal-kit shop, on PySpark."""

__version__ = "0.1.0"
