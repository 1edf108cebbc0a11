"""End-to-end plans: reports, word rankings, classifier, quality, time and sketch reports."""
