"""Country-year panel models, from staging to risk scores, implemented as DataFrame transformations."""
