"""Writers for lake layers, topics, archives and reports."""
