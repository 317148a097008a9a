"""The dashboard's measures and shared dimensions."""
