"""Incident count thresholds that a group must exceed for its rates to be considered reliable."""

from blotter.operators.thresholds import Threshold

RELIABLE_PREMISE_THRESHOLD = 1_000
DASHBOARD_PREMISE_THRESHOLD = 2_000
LARGE_DIVISION_THRESHOLD = 45_000

# The relative threshold retains a city's larger divisions even if none reaches the absolute one.
VOLUME_THRESHOLDS = {
    "premise": Threshold(RELIABLE_PREMISE_THRESHOLD),
    "division": Threshold(LARGE_DIVISION_THRESHOLD, share=0.04),
}
