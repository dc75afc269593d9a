"""DataFrame-to-DataFrame operators: cleaning, reshaping, inventory, forecast, sales, scorecard, quality."""
