"""Models that predict the direction of the next open from headline terms and market features."""
