"""Composable DataFrame transformations for the detection pipeline."""
