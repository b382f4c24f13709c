"""Order lifecycle business rules, from pricing to follow-up, applied to recorded orders."""
