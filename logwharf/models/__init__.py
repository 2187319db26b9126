"""Models of visitor behaviour, trained on the landed pageview table."""
