"""DataFrame -> DataFrame operators of the weekday profile pipeline."""
