"""Building blocks: indicators, series slicing, features, models, joins and change feeds."""
