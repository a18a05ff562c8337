"""Feature engineering: derive the 15 numeric model features from the 19 raw step columns."""
