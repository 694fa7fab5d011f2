"""The seven standard metrics that every daily run exports."""
