"""Load the star schemas into a warehouse whose surrogate keys are stable across loads."""
