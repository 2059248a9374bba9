"""Models trained on traffic data: durations, forecasts, destinations and reference points."""
