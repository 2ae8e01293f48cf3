"""DataFrame -> DataFrame operators over the stops and routes tables."""
