"""DataFrame-to-DataFrame operators over packet, flow and label tables."""
