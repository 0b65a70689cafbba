"""Analyses of journeys and basket claims: access, market, timing, prescribers, therapy and market-wide sketches."""
