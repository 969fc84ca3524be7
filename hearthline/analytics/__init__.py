"""Market analyses on prepared sales and listings."""
