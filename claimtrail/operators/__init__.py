"""DataFrame operators that transform raw claims into milestones and journeys, plus supporting skew-safe utilities."""
