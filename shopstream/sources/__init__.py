"""Sources and sinks: collections (tables), topics and stores."""
