"""DataFrame-in, DataFrame-out operators of the offer-decision engine."""
